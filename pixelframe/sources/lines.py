"""Raw pixel CSV lines: header removal, parsing, validation and quarantine.

A data line is ``label,p0,...,p63``. Lines come from a text read (one row per line, with the
file path in ``source``), so headers may recur anywhere, files written with CRLF keep a
trailing carriage return, and dirty lines (blank, ragged, non-numeric) are common. Every step
here is a narrow projection or filter of built-in expressions: no shuffle, no Python, and the
whole line is judged alone, which also makes the same code usable on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_TOKEN = "label"
NUM_PIXELS = 64
NUM_CLASSES = 9
TEST_PREFIX = "incoming/test/"

# A number token: digits, optionally a '.' and more digits. '\z' is the true end of input.
_NUMBER = r"[0-9]+(\.[0-9]+)?"
# The same token with possessive quantifiers, which never backtrack (valid tokens are
# unambiguous), for the hot validity check over whole lines.
_NUMBER_FAST = r"[0-9]++(?:\.[0-9]++)?+"
_LABEL_RE = r"^ *+0*[0-8] *+\z"


def _pixels_pattern(n: int) -> str:
    """Regex for ``n`` comma-separated number tokens, each padded by spaces."""
    return rf"^(?: *+{_NUMBER_FAST} *+,){{{n - 1}}} *+{_NUMBER_FAST} *+\z"


def _field_count(text: Column) -> Column:
    """Number of comma-separated fields, counted without splitting."""
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) + 1


def landing_path() -> Column:
    """A file's path from its ``incoming`` folder on, which tells training from test files."""
    return F.regexp_replace(F.col("_metadata.file_path"), r"^.*/(?=incoming/)", "")


def read_lines(spark, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path``, one row per line with its file path.

    This is the shape the stored ``pixel_lines`` table has, so every line job runs on either.
    """
    return spark.read.text(path, lineSep="\n").select(
        landing_path().alias("source"), "value")


def read_labeled_lines(spark, path: str) -> DataFrame:
    """Labelled examples straight from pixel CSV files: lines read, judged and parsed."""
    return line_examples(read_lines(spark, path))


def category_name(col: Column | str, prefix: str = "class_") -> Column:
    """A category from a label: ``prefix`` followed by the label text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c.cast("string"))


def line_text(value: str = "value") -> Column:
    """The line with one trailing carriage return removed."""
    v = F.col(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def is_blank(text: Column) -> Column:
    """Empty or only spaces."""
    return F.trim(text) == ""


def is_header(text: Column, token: str = HEADER_TOKEN) -> Column:
    """The text before the first comma equals ``token`` exactly (case and spaces count)."""
    return F.substring_index(text, ",", 1) == F.lit(token)


def drop_header_rows(df: DataFrame, token: str = HEADER_TOKEN, value: str = "value") -> DataFrame:
    """Drop header lines wherever they occur; every other row, blank lines included, stays."""
    return df.where(~is_header(line_text(value), token))


def parse_labeled_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Split non-header, non-blank lines into label, category and float features.

    Nothing is judged here: a label that is not an optional '-' and digits within int range
    is null, a feature that is not a number token is null, and ragged lines keep their length.
    """
    text = line_text(value)
    fields = F.split(text, ",", -1)
    head = F.trim(fields.getItem(0))
    rest = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    features = F.transform(
        rest,
        lambda x: F.when(F.trim(x).rlike(rf"^{_NUMBER}\z"), F.trim(x).try_cast("float")),
    )
    label = F.when(head.rlike(r"^-?[0-9]+\z"), head.try_cast("int"))
    return (
        df.where(~is_header(text) & ~is_blank(text))
        .select(
            "source",
            label.alias("label"),
            F.concat(F.lit("class_"), head).alias("category"),
            features.alias("features"),
            (F.size(fields) - 1).alias("n_values"),
        )
    )


def _judged(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the line's kind (blank, header, data, bad) and the first rule a bad line breaks."""
    text = line_text(value)
    n_fields = _field_count(F.col("__text"))
    head = F.substring_index(F.col("__text"), ",", 1)
    tail = F.expr("substring(__text, length(substring_index(__text, ',', 1)) + 2)")
    reason = (
        F.when(n_fields != NUM_PIXELS + 1, F.lit("field_count"))
        .when(~head.rlike(_LABEL_RE), F.lit("label"))
        .when(~tail.rlike(_pixels_pattern(NUM_PIXELS)), F.lit("pixel"))
    )
    kind = (
        F.when(is_blank(F.col("__text")), F.lit("blank"))
        .when(is_header(F.col("__text")), F.lit("header"))
        .when(F.col("__reason").isNull(), F.lit("data"))
        .otherwise(F.lit("bad"))
    )
    return (
        df.withColumn("__text", text)
        .withColumn("__fields", n_fields)
        .withColumn("__reason", reason)
        .withColumn("__kind", kind)
    )


def _examples(judged: DataFrame, keep_text: bool = False) -> DataFrame:
    # A valid line holds only number tokens padded by spaces, so its trimmed fields joined
    # by commas are the line without its spaces; everything below is built-in and codegen'd.
    clean = judged.where(F.col("__kind") == "data").select(
        "source", F.replace(F.col("__text"), F.lit(" "), F.lit("")).alias("__clean"))
    parts = F.split(F.col("__clean"), ",", -1)
    label = F.substring_index(F.col("__clean"), ",", 1).cast("int")
    extra = [F.col("__clean").alias("text")] if keep_text else []
    return clean.select(
        "source",
        F.when(F.col("source").startswith(TEST_PREFIX), F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
        F.md5(F.col("__clean")).alias("example_key"),
        label.alias("label"),
        F.concat(F.lit("class_"), label.cast("string")).alias("category"),
        F.slice(parts, 2, NUM_PIXELS).cast("array<float>").alias("features"),
        *extra,
    )


def line_examples(df: DataFrame, value: str = "value", keep_text: bool = False) -> DataFrame:
    """Valid data lines as labelled examples.

    Columns: source, split ('test' for files under ``incoming/test/``), example_key (MD5 of
    the 65 trimmed fields, so repeated lines share a key), label, category, features, and
    with ``keep_text`` the trimmed fields joined by commas as ``text``.
    """
    return _examples(_judged(df, value), keep_text)


def line_quarantine(df: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are neither data, header nor blank, with the first rule each breaks."""
    return (
        _judged(df, value)
        .where(F.col("__kind") == "bad")
        .select("source", F.col(value).alias("value"), F.col("__reason").alias("reason"),
                F.col("__fields").cast("int").alias("fields"))
    )


def split_lines(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Both outputs of one judgement: (examples, quarantine)."""
    judged = _judged(df, value)
    quarantine = judged.where(F.col("__kind") == "bad").select(
        "source", F.col(value).alias("value"), F.col("__reason").alias("reason"),
        F.col("__fields").cast("int").alias("fields"))
    return _examples(judged), quarantine


def line_outputs(df: DataFrame, value: str = "value") -> DataFrame:
    """One judgement, both outputs: rows tagged ``output`` 'examples' or 'quarantine'.

    Writing this frame partitioned by ``output`` stores the examples table and the
    quarantine in a single pass over the input; blank and header lines are dropped.
    """
    judged = _judged(df, value)
    data = F.col("__kind") == "data"
    clean = F.replace(F.col("__text"), F.lit(" "), F.lit(""))
    label = F.substring_index(clean, ",", 1).cast("int")
    return judged.where(F.col("__kind").isin("data", "bad")).select(
        F.when(data, F.lit("examples")).otherwise(F.lit("quarantine")).alias("output"),
        "source",
        F.when(data, F.when(F.col("source").startswith(TEST_PREFIX), F.lit("test"))
               .otherwise(F.lit("train"))).alias("split"),
        F.when(data, F.md5(clean)).alias("example_key"),
        F.when(data, label).alias("label"),
        F.when(data, F.concat(F.lit("class_"), label.cast("string"))).alias("category"),
        F.when(data, F.slice(F.split(clean, ",", -1), 2, NUM_PIXELS).cast("array<float>"))
        .alias("features"),
        F.when(~data, F.col(value)).alias("value"),
        F.when(~data, F.col("__reason")).alias("reason"),
        F.when(~data, F.col("__fields").cast("int")).alias("fields"),
    )


EXAMPLE_COLUMNS = ["source", "split", "example_key", "label", "category", "features"]
QUARANTINE_COLUMNS = ["source", "value", "reason", "fields"]
