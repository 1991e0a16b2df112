"""Bin-pack pieces of tokenized documents into fixed-capacity sequences.

Only the length histogram is collected to the driver. `packing_plan` converts it into slot ranges
for each length, and each piece is joined to its slot by its rank among pieces of the same length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.packing_plan import SlotRange, plan_sequence_groups, assign_slots
from funnelhouse.llm.runtime import store
from funnelhouse.operators.ordered import OrderedGroups, count_before
from funnelhouse.scratch import Scratch

SEQUENCE_TOKENS = 2048


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_count: int = 256,
    small_length_ratio: float = 0.25,
) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to rows with a `length` column.

    `tokenize(documents, piece_tokens=capacity)` produces suitable input. Lengths above
    `small_length_ratio * capacity` are rounded up within `group_count` groups; more groups waste
    less capacity but take longer to plan. Pieces of equal length are assigned in input order, so
    randomly ordered input gives well-mixed sequences. Duplicate rows each get their own slot, and
    empty input gives empty output. Raises ValueError if a length is null or outside [1, capacity].
    """
    spark = pieces_df.sparkSession
    indexed_df = pieces_df.select(
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct("*").alias("piece"),
    )
    with Scratch(spark) as scratch:
        by_length = OrderedGroups.of(
            store(indexed_df, scratch), ["length"], ["arrival"]
        )
    # Safe to collect: at most one row per valid length, plus a null row for all invalid lengths.
    histogram = dict(by_length.rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Like the number of sequence groups, the number of slot ranges is bounded by capacity alone.
    slots = list(
        assign_slots(
            plan_sequence_groups(histogram, capacity, group_count, small_length_ratio)
        )
    )
    slots = spark.createDataFrame(
        slots, ", ".join(f"{name} long" for name in SlotRange._fields)
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    packed_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        by_length.with_running(rank=count_before())
        .rows.join(F.broadcast(slots), "length")
        .where("first_rank <= rank AND rank < stop_rank")
        .select(packed_piece.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
