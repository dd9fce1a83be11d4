"""Read text files as numbered lines tagged with their file's header, and write lines back to files with headers.

Spark's CSV source applies one header to all files and does not report line numbers for malformed records. Columns
vary between source files, so they are read as text and parsed by :mod:`starhouse.sources.delimited`.

Regardless of file size, a leading byte order mark is skipped, and only LF and CRLF are treated as line endings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from starhouse.operators.joins import broadcast_if_small
from starhouse.operators.ordering import number_rows
from starhouse.operators.tables import union_by_name
from starhouse.session import checkpoint, materialize
from starhouse.sources.folders import (
    bulk_listing,
    literal,
    empty_dataframe,
    overwrite_partitions,
    copy_hidden_files,
)
from starhouse.sources.schemas import ID, TEXT, columns

# A transformation that filters rows or adds columns.
Transform = Callable[[DataFrame], DataFrame]

# Files up to this size are read whole. The target output file size is half of this.
WHOLE_FILE_BYTES = 32 << 20

# Chunk size used when rebalancing a file's lines across tasks.
_LINES_PER_CHUNK = 1024

_BYTE_ORDER_MARK = "\ufeff"


def unchanged(value):
    return value


def with_header(files: DataFrame) -> DataFrame:
    """Add the first line of each ``file_text`` as ``header``, dropping empty files."""
    text = expr(
        f"IF(startswith(file_text, '{_BYTE_ORDER_MARK}'), substr(file_text, 2), file_text)"
    )
    header = regexp_extract("file_text", r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    return (
        files.withColumn("file_text", text)
        .filter("file_text != ''")
        .withColumn("header", header)
    )


def split_lines(
    files: DataFrame, header_transform: Transform = unchanged, deal_out: bool = False
) -> DataFrame:
    """Explode (file_text, ...) into (..., header, line_number, text), where the header is line 1.

    ``header_transform`` may derive columns from the header and runs before the lines are exploded. With
    ``deal_out``, chunks of lines are rebalanced across tasks, since parsing a line costs far more than shuffling it.
    """
    files = with_header(files)
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    chunks = files.selectExpr(
        *passthrough_cols,
        "0 AS _run",
        r"split(replace(file_text, '\r\n', '\n'), '\n') AS _lines",
    )
    if deal_out:
        chunks_expr = f"transform(sequence(1, size(_lines), {_LINES_PER_CHUNK}), first -> slice(_lines, first, {_LINES_PER_CHUNK}))"
        chunks = chunks.selectExpr(
            *passthrough_cols, f"posexplode_outer({chunks_expr}) AS (_run, _lines)"
        )
        chunks = chunks.hint("rebalance", "file_path", "_run")
    lines = header_transform(chunks).selectExpr(
        "*", "posexplode_outer(_lines) AS (_index, _text)"
    )
    numbered = lines.selectExpr(
        "*", f"_run * {_LINES_PER_CHUNK}L + _index + 1 AS line_number", "_text AS text"
    )
    return numbered.drop("_run", "_lines", "_index", "_text")


class TextFiles:
    """Reader for files at or below ``paths`` whose names end in ``suffix``. ``file_path`` holds each file's URI.

    ``path_transform`` may filter on ``file_path`` and derive columns from it; pruned files are not opened. Spark
    ignores names that start with a dot or an underscore, so ``hidden_files`` are read from copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        suffix: str,
        path_transform: Transform = unchanged,
        hidden_files: Sequence[str] = (),
    ):
        self._spark = spark
        self._suffix = suffix
        self._by_path = path_transform
        self._paths = [*map(literal, paths)]
        self._file_path = col("_metadata.file_path")
        self._modified = unix_millis("_metadata.file_modification_time")
        if hidden_files:
            folder, copies = copy_hidden_files(spark, hidden_files, suffix)
            position = array_position(
                lit([copy.name for copy in copies]), col("_metadata.file_name")
            ).cast("int")
            self._paths.append(folder)
            self._file_path = coalesce(
                get(lit([copy.uri for copy in copies]), position - 1), self._file_path
            )
            self._modified = coalesce(
                get(lit([copy.modified for copy in copies]), position - 1),
                self._modified,
            )

    def stamps(self) -> DataFrame:
        """Return one row per file with ``stamp``, a hash of its path, size and modification time. No file is opened."""
        if not self._paths:
            return self._by_path(
                empty_dataframe(self._spark, columns(file_path=TEXT, stamp=ID))
            )
        fingerprint = xxhash64(self._file_path, "length", self._modified).alias("stamp")
        return self._placed(self._scan("binaryFile"), fingerprint)

    def headers(self, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return one row per non-empty file with its ``header``. Only the first block of a large file is read."""
        if not self._paths:
            return self._by_path(
                empty_dataframe(self._spark, columns(file_path=TEXT, header=TEXT))
            )
        is_small = col("_metadata.file_size") <= whole_file_bytes
        small_files = self._placed(
            self._scan("text", wholetext=True).filter(is_small),
            col("value").alias("file_text"),
        )
        first_blocks = (
            self._scan("text", lineSep="\n")
            .filter(~is_small)
            .filter("_metadata.file_block_start = 0")
        )
        first_blocks = self._placed(first_blocks, "value").withColumn(
            "place", monotonically_increasing_id()
        )
        large_file_headers = first_blocks.groupBy("file_path").agg(
            min_by(_strip_line_ending(lit(False)), "place").alias("header")
        )
        return (
            with_header(small_files)
            .drop("file_text")
            .unionByName(self._by_path(large_file_headers))
        )

    def lines(
        self,
        header_transform: Transform = unchanged,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> DataFrame:
        """Return all lines in the format produced by :func:`split_lines`.

        Files are read whole, and only shuffled if a few large ones would leave most cores idle. Files larger than
        ``whole_file_bytes`` are split across tasks, with the same result.
        """
        if not self._paths:
            return split_lines(
                self._by_path(
                    empty_dataframe(
                        self._spark, columns(file_path=TEXT, file_text=TEXT)
                    )
                ),
                header_transform,
            )
        size = col("_metadata.file_size")
        files = self._scan("text", wholetext=True)
        num_heavy_tasks = _count_scan_tasks(files.filter(size > whole_file_bytes // 16))
        small_files = self._placed(
            files.filter(size <= whole_file_bytes), col("value").alias("file_text")
        )
        lines = split_lines(
            small_files,
            header_transform,
            0 < num_heavy_tasks < 4 * self._spark.sparkContext.defaultParallelism,
        )
        if not num_heavy_tasks or not _count_scan_tasks(
            files.filter(size > whole_file_bytes)
        ):
            return lines
        large_file_lines = self._scan("text", lineSep="\n").filter(
            size > whole_file_bytes
        )
        return lines.unionByName(self._in_blocks(large_file_lines, header_transform))

    def _in_blocks(self, scan: DataFrame, header_transform: Transform) -> DataFrame:
        """Number the lines of files read in blocks, using per-block line counts.

        The lines are materialized first, because a second scan might use different split boundaries.
        """
        block_cols = ["file_path", "block", "file_size"]
        lines = self._placed(
            scan,
            col("_metadata.file_block_start").alias("block"),
            "_metadata.file_size",
            "value",
        )
        lines = materialize(
            lines.select(
                *block_cols, monotonically_increasing_id().alias("place"), "value"
            )
        )
        block_bytes = F.sum(octet_length("value") + 1).alias("bytes")
        blocks = lines.groupBy(*block_cols).agg(
            F.min("place").alias("place"), count("*").alias("lines"), block_bytes
        )
        file_window = Window.partitionBy("file_path")
        # Without a trailing newline, the byte total is the file size + 1, or - 2 if a 3-byte BOM was skipped.
        is_unterminated = (F.sum("bytes").over(file_window) - col("file_size")).isin(
            1, -2
        )
        blocks = blocks.withColumns(
            {
                "shift": F.sum("lines").over(file_window.orderBy("block"))
                - col("lines")
                - col("place")
                + 1,
                "open_line": when(is_unterminated, F.sum("lines").over(file_window)),
            }
        )
        first_lines = lines.filter("block = 0").join(
            blocks, ["file_path", "block", "place"]
        )
        headers = first_lines.select(
            "file_path", _strip_line_ending(col("open_line") == 1).alias("header")
        )
        blocks = blocks.select("file_path", "block", "shift", "open_line").join(
            headers, "file_path"
        )
        numbered = lines.join(
            materialize(header_transform(self._by_path(blocks))), ["file_path", "block"]
        )
        numbered = numbered.withColumn("line_number", expr("place + shift"))
        numbered = numbered.withColumn(
            "text", _strip_line_ending(expr("line_number = open_line"))
        )
        return numbered.drop(
            "block", "file_size", "place", "value", "shift", "open_line"
        )

    def _scan(self, file_format: str, **options: str | bool) -> DataFrame:
        reader = self._spark.read.options(
            pathGlobFilter=f"*{self._suffix}", recursiveFileLookup=True, **options
        )
        with bulk_listing(self._spark):
            return reader.load(self._paths, file_format)

    def _placed(self, scan: DataFrame, *cols: Column | str) -> DataFrame:
        return self._by_path(scan.select(self._file_path.alias("file_path"), *cols))


def _strip_line_ending(is_unterminated: Column) -> Column:
    """Strip the trailing CR from a ``value`` split on LF, unless it is a final line with no trailing LF."""
    return when(is_unterminated, col("value")).otherwise(
        regexp_replace("value", r"\r\z", "")
    )


def _count_scan_tasks(files: DataFrame) -> int:
    """Return the number of scan tasks. Spark derives this from the file listing without running a job."""
    return files.rdd.getNumPartitions()


def write_lines(
    lines: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    scope: str | None,
    order_by: Sequence[str] = (),
    file_bytes: int = WHOLE_FILE_BYTES // 2,
    format_header: Callable[[Column], Column] = unchanged,
) -> None:
    """Write (*partition_cols, header, text) as files with a header line, overwriting the partitions in ``scope``.

    Lines that share a partition and header are split into files of about ``file_bytes``, which compacts small
    sources and spreads large ones across tasks. With ``order_by``, lines and files follow that order; otherwise,
    each file is sorted by ``file_path`` and ``line_number``. ``lines`` is read twice, first to compute sizes.

    A task writes one file per directory, so files in the same directory are assigned to different tasks. Each task
    sorts its lines, header first, and streams them out.
    """
    layout_cols = [*partition_cols, "header"]
    if order_by:
        lines = number_rows(lines, [*layout_cols, *order_by], "_row")
        file_offset_expr = "(_row - _start) div ceil(_lines / _files)"
    else:
        lines = lines.withColumn("_row", struct("file_path", "line_number"))
        file_offset_expr = "pmod(xxhash64(_row), _files)"
    size = F.sum(octet_length("text") + 1)
    partition_window = Window.partitionBy(*partition_cols).orderBy("header")
    layouts = lines.groupBy(*layout_cols, xxhash64(*layout_cols).alias("_layout")).agg(
        size.alias("_bytes"),
        ceil(size / file_bytes).alias("_files"),
        count("*").alias("_lines"),
        (F.min("_row") if order_by else lit(0)).alias("_start"),
    )
    layouts = checkpoint(
        layouts.withColumn(
            "_first", F.sum("_files").over(partition_window) - col("_files")
        )
    )
    num_layouts, max_files_per_partition, total_bytes = layouts.selectExpr(
        "count(*)", "max(_first + _files)", "sum(_bytes)"
    ).first()
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        max(
            max_files_per_partition,
            total_bytes // file_bytes,
            min(num_layouts, parallelism),
        )
        if num_layouts
        else 1
    )

    def assign_task(file_index_expr: str) -> Column:
        """Map a file index to a task ID. Ordered output starts at task 0, since files are named by task ID."""
        return (
            (lit(0) if order_by else pmod(xxhash64(*partition_cols), lit(num_tasks)))
            + expr(file_index_expr)
        ) % num_tasks

    header_rows = layouts.withColumn(
        "_file", expr("explode(sequence(_first, _first + _files - 1))")
    )
    header_rows = header_rows.select(
        *partition_cols,
        assign_task("_file").alias("_task"),
        format_header(col("header")).alias("value"),
    )
    # Terminate lines that end in CR with CRLF, so the original CR is preserved when the file is read back.
    text = expr(r"IF(endswith(text, '\r'), text || '\r', text)").alias("value")
    layout_stats = broadcast_if_small(layouts.drop(*layout_cols), num_layouts)
    data_rows = lines.withColumn("_layout", xxhash64(*layout_cols)).join(
        layout_stats, "_layout"
    )
    data_rows = data_rows.select(
        *partition_cols,
        assign_task(f"_first + {file_offset_expr}").alias("_task"),
        "_row",
        text,
    )
    output_rows = union_by_name([data_rows, header_rows]).repartitionById(
        num_tasks, col("_task").cast("int")
    )
    overwrite_partitions(
        output_rows.sortWithinPartitions(*partition_cols, "_row").select(
            *partition_cols, "value"
        ),
        root,
        partition_cols,
        scope,
        "text",
    )
