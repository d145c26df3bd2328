"""Deduplicate boilerplate lines, such as menus and footers, across documents using an incremental index.

Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A-Z.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.expressions import ASCII_WHITESPACE, ascii_lower, let, text_or_empty
from flagfall.llm.rows import ROW_KEY, join_results, row_key, unpack_rows
from flagfall.operators.joins import join_skew_safe
from flagfall.sources.files import Location
from flagfall.sources.workspace import materialize, scratch_folder, scratch_scope

_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high bigint, low bigint, n_docs bigint, keeper bigint"
_NULL_ID_SENTINEL = -(2**63)
_COMPLETE = "_COMPLETE"


def deduplicate_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove lines shared by at least `min_docs` documents from all but the newest of those documents.

    Only lines of at least `min_length` characters are considered. The newest document has the largest `doc_id` and
    keeps every occurrence of the line. `text` is replaced with the remaining lines, and `n_lines` (the original count)
    and `n_dropped` are added. Null or empty text counts as one empty line. Every row counts as a document, including
    duplicates, and all rows with the largest ID keep the line. Null IDs sort lowest. The input is indexed in `batches`
    ID ranges; the number of batches does not affect the result.
    """
    spark = docs.sparkSession
    with scratch_scope() as persist_result:
        hashed = materialize(
            hash_lines(docs, min_length).withColumn(
                "batch", _batch_number_newest_first(docs, batches)
            ),
            "batch",
        )
        index = LineIndex(spark, scratch_folder(spark, "line-index"), min_docs)
        for batch_id in range(batches):
            index.add(hashed.filter(F.col("batch") == batch_id), batch_id)
        duplicates = persist_result(index.repeats_in(hashed))
    return drop_lines(docs, duplicates)


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return each document's `lines` of at least `min_length` characters as (high, low, line_no), sorted by hash."""

    def hash_line(line: Column, line_no: Column) -> Column:
        def build_entry(normalized: Column) -> Column:
            high = F.xxhash64(normalized)
            low = F.xxhash64(F.lit(1), normalized)
            return F.when(
                F.length(normalized) >= min_length, F.struct(high, low, line_no)
            )

        return let(
            let(F.btrim(line, F.lit(ASCII_WHITESPACE)), ascii_lower), build_entry
        )

    lines = F.sort_array(
        F.array_compact(F.transform(F.split(text_or_empty(), "\n"), hash_line))
    )
    return docs.select(
        *row_key(),
        lines.cast("array<struct<high: bigint, low: bigint, line_no: int>>").alias(
            "lines"
        ),
    )


def drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines listed in `duplicates`, a materialized result of `LineIndex.repeats_in`, from each document."""
    joined = join_results(docs, duplicates).withColumn(
        "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
    )
    remaining = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), line_nos), line_no -> lines[line_no])"
    )
    return unpack_rows(
        joined,
        text=F.when(F.isnull("line_nos"), F.coalesce("row.text", F.lit(""))).otherwise(
            F.array_join(remaining, "\n")
        ),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size("line_nos")).cast("bigint"),
    )


@dataclass(frozen=True)
class Run:
    """A sorted run of hashes for a range of `batches`. Each write attempt uses its own folder to isolate failures."""

    batches: range
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def folder(self) -> str:
        return f"batches-{self.batches.start}-{self.batches.stop}-{self.attempt}"


class LineIndex:
    """An LSM-style index of line hashes, persisted as sorted runs in a folder that later applications can reopen.

    A run stores each hash with its document count and `keeper`, the largest ID among those documents. A level-k run
    covers 2^k batches, and two runs at the same level are compacted into one at the next level, so n batches leave
    at most log2(n) + 1 runs. All runs share the same bucketing and sort order, so a batch can be merged without
    shuffling them, provided the session's shuffle partition count does not exceed `buckets`. Runs superseded by
    compaction are no longer read, and the caller is responsible for deleting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 3,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder).absolute()
        settings_path = self.folder / "_settings.json"
        if not settings_path.exists():
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            settings_path.write_text(
                json.dumps({"min_docs": min_docs, "buckets": buckets})
            )
        settings = json.loads(settings_path.read_text())
        if settings["min_docs"] != min_docs:
            raise ValueError(
                f"The index in {folder} was built for min_docs={settings['min_docs']}"
            )
        self.min_docs = min_docs
        self.buckets = settings["buckets"]

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        name_parts = (
            marker.split("/")[0].split("-")
            for marker in self.folder.glob(f"batches-*/{_COMPLETE}")
        )
        committed_runs = (
            Run(range(int(start), int(stop)), attempt)
            for _, start, stop, attempt in name_parts
        )
        longest_by_start = {
            run.batches.start: run
            for run in sorted(committed_runs, key=lambda run: run.batches.stop)
        }
        runs, start = [], 0
        while start in longest_by_start:
            runs.append(longest_by_start[start])
            start = longest_by_start[start].batches.stop
        return runs

    def add(self, hashed: DataFrame, batch_id: int) -> None:
        """Index the output of `hash_lines`. Batch IDs must be consecutive from 0; already indexed batches are skipped.

        Hashes that already meet `min_docs` in an existing run, with an equal or newer `keeper`, cannot affect the
        result and are filtered out by an anti join. The remaining hashes are written as a new run.
        """
        runs = self.runs()
        next_batch_id = runs[-1].batches.stop if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            self._write(
                reduce(self._without_settled, runs, _count_documents(hashed)),
                Run(range(batch_id, batch_id + 1)),
            )
        self._compact()

    def repeats_in(self, hashed: DataFrame) -> DataFrame:
        """Return the `line_nos` to drop per document, based on the current index. Documents with none are omitted."""
        if not (runs := self.runs()):
            raise ValueError(f"The index in {self.folder.uri} has no batch yet")
        duplicate_hashes = reduce(_merge_runs, map(self._read, reversed(runs))).filter(
            F.col("n_docs") >= self.min_docs
        )
        lines = hashed.select(*ROW_KEY, F.inline("lines"))
        return (
            join_skew_safe(
                lines,
                materialize(duplicate_hashes.drop("n_docs")),
                _HASH_COLUMNS,
                ROW_KEY,
            )
            .filter(_doc_priority() < F.col("keeper"))
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("line_no").alias("line_nos"))
        )

    def _without_settled(self, entries: DataFrame, run: Run) -> DataFrame:
        known_duplicates = (
            self._read(run)
            .filter(F.col("n_docs") >= self.min_docs)
            .hint("merge")
            .alias("run")
        )
        join_condition = F.expr(
            "run.high = new.high AND run.low = new.low AND run.keeper >= new.keeper"
        )
        return entries.alias("new").join(known_duplicates, join_condition, "left_anti")

    def _compact(self) -> None:
        """Repeatedly merge the two newest runs while they are at the same level."""
        while len(last_two := self.runs()[-2:]) == 2 and len(
            last_two[0].batches
        ) <= len(last_two[1].batches):
            self._write(
                _merge_runs(*map(self._read, last_two)),
                Run(range(last_two[0].batches.start, last_two[1].batches.stop)),
            )

    def _write(self, entries: DataFrame, run: Run) -> None:
        with self._catalogued(run) as table:
            entries.write.insertInto(table)
        (self.folder / run.folder / _COMPLETE).write_text("")

    def _read(self, run: Run) -> DataFrame:
        with self._catalogued(run) as table:
            return self.spark.table(table)

    @contextmanager
    def _catalogued(self, run: Run) -> Iterator[str]:
        """Temporarily register a run as an external table and yield the table name.

        Spark only reads bucketing metadata from the catalog. Dropping an external table leaves its files intact.
        """
        table = f"flagfall_lines_{uuid.uuid4().hex}"
        location = self.folder / run.folder
        location.make_folder()
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) SORTED BY (high, low) "
            f"INTO {self.buckets:d} BUCKETS LOCATION {location.uri!r}"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two runs, summing the document counts and taking the largest `keeper` for each hash.

    This must be a join: Spark 4.1 fails to combine matching keys when grouping a union of bucketed tables.
    """
    merged = one.alias("one").join(
        other.hint("merge").alias("other"), list(_HASH_COLUMNS), "full"
    )
    return merged.selectExpr(
        *_HASH_COLUMNS,
        "zeroifnull(one.n_docs) + zeroifnull(other.n_docs) AS n_docs",
        "greatest(one.keeper, other.keeper) AS keeper",
    )


def _count_documents(hashed: DataFrame) -> DataFrame:
    is_new_hash = (
        "i = 0 OR line.high != lines[i - 1].high OR line.low != lines[i - 1].low"
    )
    doc_hashes = hashed.select(
        _doc_priority().alias("keeper"),
        F.expr(f"inline(filter(lines, (line, i) -> {is_new_hash}))"),
    )
    return doc_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.max("keeper").alias("keeper")
    )


def _doc_priority() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def _batch_number_newest_first(docs: DataFrame, batches: int) -> Column:
    """Assign similarly sized batches by descending ID, so a line's `keeper` is in the first batch containing it."""
    ids = docs.select(_doc_priority().alias("id"))
    boundaries = ids.approxQuantile("id", [i / batches for i in range(batches)], 0.01)[
        1:
    ]
    return sum(
        ((_doc_priority() < boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
