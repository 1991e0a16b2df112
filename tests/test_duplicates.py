"""Check fuzzy name matching against a brute-force pairwise comparison, using synthetic names."""

from random import Random

import pytest

from funnelhouse import jobs
from tests import row_by_row
from tests.building import raw, write_inputs
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_matches_edited_names_of_varying_length(spark, tmp_path, max_distance):
    rng = Random(max_distance)
    names = [
        "".join(rng.choices("abÉ😀 ", k=size)) for size in (1, 2, 3, 5, 8, 9, 17, 40)
    ]
    for _ in range(120):
        name = rng.choice(names)
        edit_pos = rng.randint(0, len(name))
        suffix = name[edit_pos + rng.randint(0, 1) :]
        names.append(name[:edit_pos] + rng.choice(["", "c", "É", "\t"]) + suffix)
    organizations = [
        raw({"id": f"o{n}", "name": name})
        for n, name in enumerate([*names, None, None, " "])
    ]
    folder = write_inputs(tmp_path, raw_organizations=organizations)
    actual = collect_rows(
        jobs.duplicate_organizations(spark, str(folder), max_distance)
    )
    assert_same_rows(actual, row_by_row.duplicate_organizations(folder, max_distance))
