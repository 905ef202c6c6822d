"""Labelling by position ranges, and label sheets for photo batches.

A label sheet gives half-open ranges ``[lo, hi)`` of listing positions and a class for each;
positions covered by no range take a default class. Sheets are versioned per batch; the
highest version is current. Range lookups are equi-joins on (batch, bucket of positions)
plus a range filter, so a hot batch is spread over many buckets and no task pairs every file
of a batch with every range of its sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordinal import with_position

NUM_CLASSES = 9
DEFAULT_CLASS = 1
BUCKET_WIDTH = 256

# The nine half-open listing-position ranges (lo, hi, class) of the landmark photo collection,
# in order; every other position has class 1.
LANDMARK_RANGES = [
    (0, 114, 0),
    (114, 1233, 1),
    (1233, 3789, 2),
    (3789, 5639, 3),
    (5639, 5928, 4),
    (5928, 7857, 5),
    (7857, 9809, 6),
    (9809, 10294, 7),
    (10294, 11392, 8),
]


def _overlap_flags(ranges: DataFrame, sheet_cols: list[str]) -> DataFrame:
    """Flag ranges that share a position with an earlier range of the same sheet.

    Sorted by (lo, hi), a range overlaps an earlier one exactly when its lo is below the
    running maximum hi of the ranges before it.
    """
    w = Window.partitionBy(*sheet_cols).orderBy("lo", "hi", "label") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("__prev_hi", F.max("hi").over(w)) \
        .withColumn("__overlaps", F.coalesce(F.col("lo") < F.col("__prev_hi"), F.lit(False))) \
        .drop("__prev_hi")


def check_ranges(ranges: DataFrame) -> None:
    """Raise when two non-empty ranges of a fixed range table share a position."""
    flagged = _overlap_flags(ranges.where(F.col("lo") < F.col("hi")).withColumn("__s", F.lit(0)),
                             ["__s"])
    if flagged.where("__overlaps").limit(1).count() > 0:
        raise ValueError("label ranges overlap")


def ranges_frame(spark, ranges=LANDMARK_RANGES) -> DataFrame:
    return spark.createDataFrame(ranges, "lo bigint, hi bigint, label int")


def _bucketed(ranges: DataFrame, width: int) -> DataFrame:
    """One row per (range, bucket of ``width`` positions it touches)."""
    first = F.floor(F.col("lo") / width)
    last = F.floor((F.col("hi") - 1) / width)
    return ranges.withColumn("__bucket", F.explode(F.sequence(first, last)))


def lookup_ranges(rows: DataFrame, ranges: DataFrame, position_col: str = "position",
                  keys: tuple[str, ...] = (), default: int | None = DEFAULT_CLASS,
                  label_col: str = "label", width: int = BUCKET_WIDTH) -> DataFrame:
    """Give each row the label of the non-empty range (of the same ``keys``) holding its position.

    Ranges must not overlap within a key. Ranges are clamped to the rows' largest position,
    then bucketed; rows join on (keys, bucket) and keep the match with lo <= pos < hi.
    Unmatched rows get ``default``.
    """
    keys = list(keys) or []
    join_keys = keys if keys else ["__all"]
    if not keys:
        rows = rows.withColumn("__all", F.lit(0))
        ranges = ranges.withColumn("__all", F.lit(0))
    rng = ranges.where(F.col("lo") < F.col("hi")).select(
        *join_keys, "lo", "hi", F.col(label_col).alias("__label"))
    extent = rows.groupBy(*join_keys).agg((F.max(position_col) + 1).alias("__end"))
    clamped = (rng.join(extent, on=join_keys, how="inner")
               .withColumn("hi", F.least("hi", "__end")).where(F.col("lo") < F.col("hi"))
               .drop("__end"))
    buckets = _bucketed(clamped, width).select(
        *[F.col(k).alias(f"__r_{k}") for k in join_keys],
        F.col("__bucket").alias("__r_bucket"), F.col("lo").alias("__r_lo"),
        F.col("hi").alias("__r_hi"), "__label")
    probe = rows.withColumn("__bucket", F.floor(F.col(position_col) / width))
    cond = (F.col("__bucket") == F.col("__r_bucket")) \
        & (F.col(position_col) >= F.col("__r_lo")) & (F.col(position_col) < F.col("__r_hi"))
    for k in join_keys:
        cond = cond & (F.col(k) == F.col(f"__r_{k}"))
    joined = probe.join(buckets, on=cond, how="left")
    out = joined.withColumn(label_col, F.coalesce(F.col("__label"), F.lit(default).cast("int")))
    return out.drop("__label", "__bucket", "__r_bucket", "__r_lo", "__r_hi",
                    *[f"__r_{k}" for k in join_keys], *([] if keys else ["__all"]))


def label_by_ranges(df: DataFrame, order_by: list[str], ranges: DataFrame,
                    default: int = DEFAULT_CLASS, position_col: str = "position") -> DataFrame:
    """Label rows by the half-open range of their global position in ``order_by`` order.

    Overlapping ranges are an error. Rows and ranges meet by position bucket, whatever their
    number, and Spark picks the join by their size.
    """
    check_ranges(ranges)
    positioned = with_position(df, order_by, name=position_col)
    return lookup_ranges(positioned, ranges, position_col, (), default)


# Label sheets ------------------------------------------------------------------------------

SHEET_COLUMNS = ["batch_id", "version", "lo", "hi", "label"]


def latest_sheets(annotations: DataFrame) -> DataFrame:
    """Distinct rows of each batch's highest version: the current sheets, valid or not."""
    newest = F.max("version").over(Window.partitionBy("batch_id"))
    return (annotations.select(*SHEET_COLUMNS, newest.alias("__newest"))
            .where(F.col("version") == F.col("__newest")).drop("__newest")
            .dropDuplicates(SHEET_COLUMNS))


def upsert_sheets(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new annotation rows into a state of current sheets; the result is again a state.

    The merge is a function of the union of all rows ever seen, so merging in any order or
    grouping gives the same state.
    """
    return latest_sheets(state.select(*SHEET_COLUMNS).unionByName(incoming.select(*SHEET_COLUMNS)))


def judged_rows(sheets: DataFrame) -> DataFrame:
    """Every distinct sheet row with the verdict on its whole sheet.

    Adds ``filled`` (the range is not empty), ``first`` (one row of each sheet), ``next_lo`` (of
    the sheet's next range), ``first_lo``, ``ranges`` (how many are not empty) and ``reason``,
    null for a valid sheet. All of it comes from windows over one partitioning by batch.
    """
    sheet = Window.partitionBy("batch_id", "version")
    in_order = sheet.orderBy(F.desc("filled"), "lo", "hi", "label")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    filled, label = F.col("filled"), F.col("label")
    bad_label = filled & (label.isNull() | ~label.between(0, NUM_CLASSES - 1))
    overlap = filled & (F.col("lo") < F.max("hi").over(earlier))
    return sheets.withColumn("filled", F.coalesce(F.col("lo") < F.col("hi"), F.lit(False))) \
        .withColumns({
            "first": F.row_number().over(in_order) == 1,
            "next_lo": F.lead(F.when(filled, F.col("lo"))).over(in_order),
            "__overlap": F.coalesce(overlap, F.lit(False)),
        }).withColumns({
            "first_lo": F.min(F.when(filled, F.col("lo"))).over(sheet),
            "ranges": F.count_if(filled).over(sheet),
            "reason": F.when(F.max(bad_label).over(sheet), F.lit("label"))
                       .when(F.max("__overlap").over(sheet), F.lit("overlap")),
        }).drop("__overlap")


def judge_sheets(sheets: DataFrame) -> DataFrame:
    """Per sheet: version, number of non-empty ranges and rejection reason (or null)."""
    return judged_rows(sheets).where("first").select("batch_id", "version", "ranges", "reason")


def current_ranges(sheets: DataFrame) -> DataFrame:
    """Distinct non-empty ranges of the valid current sheets."""
    return judged_rows(sheets).where("filled and reason is null").select(*SHEET_COLUMNS)


def covering_ranges(sheets: DataFrame, default: int = DEFAULT_CLASS) -> DataFrame:
    """The ranges of valid sheets, with the gaps around them as ranges of class ``default``.

    They cover every position from 0 on, so a position without a range has no valid sheet.
    """
    end, other = F.lit(2**63 - 1), F.lit(default).cast("int").alias("label")

    def part(lo, hi, label):
        return F.struct(lo.alias("lo"), F.coalesce(hi, end).alias("hi"), label)

    parts = F.array(
        F.when(F.col("first"), part(F.lit(0).cast("bigint"), F.col("first_lo"), other)),
        F.when(F.col("filled"), part(F.col("lo"), F.col("hi"), F.col("label"))),
        F.when(F.col("filled"), part(F.col("hi"), F.col("next_lo"), other)))
    return judged_rows(sheets).where("reason is null").select(
        "batch_id", F.inline(F.array_compact(parts)))


def sheet_history(annotations: DataFrame) -> DataFrame:
    """Every version of every batch's sheet: who entered it, its number of ranges, its verdict.

    Names are trimmed and lower-cased; each counts once, empty ones not at all.
    """
    sheet = ["batch_id", "version"]
    name = F.lower(F.trim("annotator"))
    people = annotations.groupBy(*sheet).agg(F.array_sort(F.collect_set(
        F.when(name != "", name))).alias("annotators"))
    judged = judge_sheets(annotations.select(*SHEET_COLUMNS).dropDuplicates(SHEET_COLUMNS))
    return people.join(judged, sheet).select(
        *sheet, "annotators", "ranges", F.coalesce("reason", F.lit("valid")).alias("verdict"))


def sheet_rejections(sheets: DataFrame) -> DataFrame:
    """Batches whose current sheet is rejected, with the reason and its range count."""
    return judge_sheets(sheets).where(F.col("reason").isNotNull()) \
        .select("batch_id", "version", "reason", "ranges")


def file_positions(files: DataFrame, group_col: str = "batch_id", path_col: str = "path") -> DataFrame:
    """0-based listing position of each file within its batch, by path as UTF-8 bytes."""
    return with_position(files, [F.col(path_col).cast("binary")], group_by=[group_col])


def photo_labels(files: DataFrame, sheets: DataFrame, default: int = DEFAULT_CLASS) -> DataFrame:
    """Each file's position in its batch and class from the batch's valid current sheet.

    Uncovered positions get ``default``; files of batches without a valid sheet get null.
    """
    positioned = file_positions(files.select("path", "batch_id"))
    return lookup_ranges(positioned, covering_ranges(sheets, default), "position", ("batch_id",),
                         default=None).select("path", "batch_id", "position", "label")
