-- The current versions that a run on 1 July 2025 takes if it has no watermark.
-- uses: export_versions
SELECT * FROM export_versions
WHERE is_current AND (status = 'ongoing'
    OR status = 'won' AND won_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(366 * 24))
