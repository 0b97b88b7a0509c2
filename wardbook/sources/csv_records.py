"""Read CSV files as numbered records of raw text, using multiple tasks per file.

Spark's CSV source cannot split a file when quoted line breaks are allowed, and it provides no row
numbers. This module reads files as plain lines instead. A multi-line record starts and ends on a
boundary line (``edge`` in column names), which is a line with an unpaired quote. The first pass
counts the lines in each input split and collects its boundaries, which is enough to number the
lines and pair the boundaries. The second pass produces the records. Only the few lines belonging
to multi-line records are shuffled, regardless of record length. If any record has inner lines
between its boundaries, an extra scan between the two passes fetches them.

A line with a stray or unclosed quote is treated as a single-line record, unless the next boundary
happens to parse as its end. Either way, the rest of the file is not affected.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    url_decode,
    url_encode,
    when,
)

from wardbook.functions.csv_text import (
    can_end_record,
    can_start_record,
    has_unpaired_quote,
)
from wardbook.session import set_default_conf
from wardbook.storage import files
from wardbook.storage.scratch import materialize

# Lines are grouped into blocks to limit the amount of text per row in the first pass.
_BLOCK_LINES = 256

_SPLIT = ["path", "split_start"]
_FILE = ["file_name", "file_start"]
_CHANGED = "the input files or their splits changed between two passes"


def write_records(records: DataFrame, folder: str) -> None:
    """Write archived records to files that round-trip through ``read_records``.

    Each export becomes a directory of ordered part files, so large exports are written in parallel.
    """
    export = concat(url_encode("file_name"), lit(".parts"))
    partitioned_df = records.withColumn("export", export).repartitionByRange(
        "export", "record_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("export", "record_id").select(
        "export", "record_text"
    )
    sorted_df.write.partitionBy("export").text(folder, lineSep="\n")


def export_name(folder: str) -> str:
    """Decode an export's file name from a partition directory created by ``write_records``."""
    encoded_name = folder.rpartition("/export=")[2].removesuffix(".parts")
    return unquote_plus(unquote(encoded_name))


def read_records(
    spark: SparkSession, path: str, only: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read a file, directory or glob and return its records and a sample of them.

    Both have ``file_name``, ``line_no``, ``record_id`` and ``record_text``. Record IDs increase
    across files in name order. The sample needs no extra scan and includes each file's first
    non-empty record. ``only`` optionally restricts the read to specific files under ``path``.
    """
    # Every DataFrame joined to the lines is materialized, so Spark broadcasts it if it is small.
    lines = _read_lines(spark, [files.escape_glob(file) for file in only] or [path])
    blocks = materialize(_summarise_blocks(lines), "blocks")
    offsets = materialize(
        _compute_split_offsets(blocks, _relative_file_name(spark, path)), "offsets"
    )
    blocks = blocks.drop("first_id", "line_count").join(offsets, _SPLIT)
    spans = materialize(_pair_record_boundaries(blocks), "spans")

    line_cols = [
        coalesce("file_name", raise_error(_CHANGED)).alias("file_name"),
        "file_start",
        _line_number().alias("line_no"),
        "text",
    ]
    lines_with_offsets = lines.join(offsets, _SPLIT, "left")
    single_line_df = lines_with_offsets.filter(col("edge").isNull()).select(line_cols)
    inner_ranges = _get_inner_line_ranges(spans)
    if not inner_ranges.isEmpty():
        line_no = col("line_no")
        is_inner = [
            expr(f"line_no DIV {_BLOCK_LINES}") == col("block"),
            (line_no > col("start")) & (line_no < col("end")),
        ]
        inner_lines = (
            lines_with_offsets.select(line_cols)
            .join(inner_ranges, is_inner)
            .drop("block", "end")
        )
        spans = materialize(_insert_inner_lines(spans, inner_lines), "spans")
        single_line_df = single_line_df.join(inner_ranges, is_inner, "left_anti")

    assembled_df = spans.select(
        *_FILE,
        array_min("lines.line_no").alias("line_no"),
        array_join("lines.text", "\n").alias("text"),
    )
    first_lines = blocks.filter(col("first_line").isNotNull()).select(
        "*", "first_line.*"
    )
    first_lines = first_lines.select(line_cols)
    return _to_records(single_line_df.unionByName(assembled_df)), _to_records(
        first_lines.unionByName(assembled_df)
    )


def _read_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read all lines. ``edge`` marks those that can open ('o'), close ('c') or do both ('b')."""
    # The default depends on the executor count, so the two passes could split files differently.
    parallelism = spark.sparkContext.defaultParallelism
    set_default_conf(spark, "spark.sql.files.minPartitionNum", str(parallelism))
    text = col("value")
    can_open = can_start_record(text)
    can_close = can_end_record(text)
    boundary_type = (
        when(can_open & can_close, "b").when(can_open, "o").when(can_close, "c")
    )
    return spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_id"),
        text.alias("text"),
        when(has_unpaired_quote(text), boundary_type).alias("edge"),
    )


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return a file's path relative to the input directory, or the export name for a part file."""
    base_path = re.split(r"/[^/]*[*?\[{]", files.qualify_path(spark, path))[0]
    depth = len(re.split("/+", base_path))
    segments = split("path", "/+")
    start_index = least(lit(depth + 1), size(segments))
    relative_path = array_join(F.slice(segments, start_index, size(segments)), "/")
    name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    part_file_pattern = r"^export=([^/]*)\.parts/[^/]*\z"
    # Decode twice: write_records encoded the name, and Spark escaped it again as a partition value.
    export = url_decode(url_decode(regexp_extract(name, part_file_pattern, 1)))
    return when(name.rlike(part_file_pattern), export).otherwise(name)


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block, with its boundaries and the preceding quote state in its split."""
    is_record = col("edge").isNull() & ~col("text").isin("", "\r")
    boundary_line = when(col("edge").isNotNull(), struct("line_id", "edge", "text"))
    blocks = lines.groupBy(
        *_SPLIT, expr(f"line_id DIV {_BLOCK_LINES}").alias("block")
    ).agg(
        F.min("line_id").alias("first_id"),
        count("*").alias("line_count"),
        F.min(when(is_record, struct("line_id", "text"))).alias("first_line"),
        sort_array(collect_list(boundary_line)).alias("edges"),
    )
    # An 'o' resets the quote state to open, a 'c' resets it to closed, and each 'b' toggles it.
    markers = array_join("edges.edge", "")
    reset_prefix = rtrim(markers, lit("b"))
    blocks_with_state = blocks.withColumns(
        {
            "edge_count": length(markers),
            "settles": reset_prefix != "",
            "flips": length(markers)
            - length(reset_prefix)
            + reset_prefix.endswith("o").cast("int"),
        }
    )
    return _with_preceding_quote_state(
        blocks_with_state, _preceding_rows_window("block").partitionBy(_SPLIT)
    )


def _preceding_rows_window(*order_cols: str) -> WindowSpec:
    return Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)


def _window_sum(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _with_preceding_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the preceding rows' boundary count and quote toggles since the last state reset."""
    cumulative_df = df.withColumn("flips_before", _window_sum("flips", window))
    toggles_before_reset = F.max(when(col("settles"), col("flips_before"))).over(window)
    return cumulative_df.withColumns(
        {
            "edges_before": _window_sum("edge_count", window),
            "settled_before": toggles_before_reset.isNotNull(),
            "flips_before": col("flips_before")
            - coalesce(toggles_before_reset, lit(0)),
        }
    )


def _compute_split_offsets(blocks: DataFrame, file_name: Column) -> DataFrame:
    """Compute split and file line offsets, and the boundary and toggle counts before each split.

    The windows hold only one narrow row per split, like the list Spark uses to plan the scan.
    """
    toggles_after = col("flips") + when(col("settles"), 0).otherwise(
        col("flips_before")
    )
    splits = blocks.groupBy(_SPLIT).agg(
        F.min("first_id").alias("first_id"),
        F.sum("line_count").alias("line_count"),
        F.sum("edge_count").alias("edge_count"),
        bool_or("settles").alias("settles"),
        max_by(toggles_after, "block").alias("flips"),
    )
    global_window = _preceding_rows_window("file_name", *_SPLIT)
    file_window = global_window.partitionBy("file_name")
    lines_before = _window_sum("line_count", global_window)
    return _with_preceding_quote_state(
        splits.withColumn("file_name", file_name), file_window
    ).select(
        *_SPLIT,
        "file_name",
        "first_id",
        "line_count",
        lines_before.alias("lines_before"),
        (lines_before - _window_sum("line_count", file_window)).alias("file_start"),
        col("edges_before").alias("edges_before_split"),
        col("flips_before").alias("flips_before_split"),
    )


def _line_number() -> Column:
    split_line_no = col("line_id") - col("first_id") + 1
    is_in_range = split_line_no.between(1, col("line_count"))
    return when(is_in_range, col("lines_before") + split_line_no).otherwise(
        raise_error(_CHANGED)
    )


def _pair_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Group boundaries by record. ``lines`` holds the first and last line, or one unpaired line."""
    inherited_toggles = when(col("settled_before"), 0).otherwise(
        col("flips_before_split")
    )
    initial_state = when(
        (inherited_toggles + col("flips_before")) % 2 == 1, "o"
    ).otherwise("c")
    # From left to right, pair each boundary that can open with the next one if that can close.
    markers = regexp_replace(
        concat(initial_state, array_join("edges.edge", "")), "[ob][cb]", "()"
    )
    paired_df = blocks.withColumn("role", F.slice(split(markers, ""), 2, size("edges")))
    boundaries = paired_df.select(
        "*", posexplode(arrays_zip("edges", "role")).alias("index", "item")
    )
    boundary_index = col("edges_before_split") + col("edges_before") + col("index")
    span_id = boundary_index - (col("item.role") == ")").cast("int")
    lines = sort_array(collect_list(struct(_line_number().alias("line_no"), "text")))
    return (
        boundaries.select("*", "item.edges.*")
        .groupBy(*_FILE, span_id)
        .agg(lines.alias("lines"))
    )


def _get_inner_line_ranges(spans: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of each record with inner lines, once per block it spans."""
    start = array_min("lines.line_no")
    end = array_max("lines.line_no")
    inner_ranges = spans.filter(end - start > 1).select(
        start.alias("start"), end.alias("end")
    )
    block_ids = expr(f"sequence(start DIV {_BLOCK_LINES}, end DIV {_BLOCK_LINES})")
    return inner_ranges.withColumn("block", explode(block_ids))


def _insert_inner_lines(spans: DataFrame, inner_lines: DataFrame) -> DataFrame:
    """Insert each span's inner lines between its boundary lines."""
    start = array_min("lines.line_no").alias("start")
    boundaries = spans.select(*_FILE, start, inline("lines"))
    lines = sort_array(collect_list(struct("line_no", "text"))).alias("lines")
    return boundaries.unionByName(inner_lines).groupBy(*_FILE, "start").agg(lines)


def _to_records(lines: DataFrame) -> DataFrame:
    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.select(
        col("line_no").alias("record_id"),
        "file_name",
        text_without_cr.alias("record_text"),
        (col("line_no") - col("file_start")).alias("line_no"),
    )
