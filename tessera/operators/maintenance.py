"""Keeping a stored index current: batch loads of new lines, file rewrites, and reading
exported index text back.

Stored tables live in a state folder; every step writes a new folder and then a record of its
completion, so a rerun after a stop picks up at the first step that has no record.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import index as ix
from tessera.operators.corpus_stats import utc_day
from tessera.runtime import broadcast_if_small, saved
from tessera.sources import corpus as cs


def _read_or_none(reader, path: str) -> DataFrame | None:
    """``reader.parquet(path)`` (``reader`` a session or a configured reader), or None when
    nothing has been written there yet."""
    try:
        return (reader.read if isinstance(reader, SparkSession) else reader).parquet(path)
    except AnalysisException:
        return None


class CompletedSteps:
    """Which steps of a job have landed, one record each, written after the step's data.

    A step without a record is done again and overwrites whatever a stopped run left of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def of(self, kind: str) -> list[str]:
        records = self.spark.read.schema("kind string, key string").option("recursiveFileLookup", "true")
        found = _read_or_none(records, self.folder)
        return [] if found is None else sorted(r.key for r in found.filter(F.col("kind") == kind).distinct().collect())

    def add(self, kind: str, key: str) -> None:
        record = self.spark.createDataFrame([(kind, key)], "kind string, key string").coalesce(1)
        record.write.mode("overwrite").parquet(f"{self.folder}/{kind}={key}")


STORED = "line_id bigint, day date, word string, doc string, tf bigint"


class IncrementalIndex:
    """An index maintained from loads of new lines.

    Each load is one folder ``<state>/batches/batch=<number>`` with the ``line_id`` of every line
    it indexed and the postings those lines add, as ``(day, word, doc, tf)`` for every day of
    ``read_at`` they came on. What is new is decided by ``line_id`` alone: lines indexed before are
    dropped with an anti-join, so a redelivery counts once and a line that comes late, for a day
    loaded long ago, is still counted.

    A record in ``<state>/done`` is written once a folder is complete; a load without one is redone.
    Every ``compact_every`` loads the newest base and the later loads are merged by ``(word, doc)``
    (ids by ``line_id``) into a new base ``<state>/bases/upto=<number>``, so each step reads one base
    and a bounded number of loads.
    """

    def __init__(self, spark: SparkSession, state_dir: str, files: DataFrame, compact_every: int = 16):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.visible = broadcast_if_small(cs.visible_files(files))
        self.compact_every = compact_every
        self.done = CompletedSteps(spark, f"{self.state}/done")
        self.batches = self.done.of("batch")
        self.bases = self.done.of("base")

    def _tables(self) -> DataFrame | None:
        """The newest base and every load after it, as one DataFrame."""
        base = self.bases[-1] if self.bases else None
        paths = ([f"{self.state}/bases/upto={base}"] if base else []) + [
            f"{self.state}/batches/batch={k}" for k in self._since_base()
        ]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else None

    def _since_base(self) -> list[str]:
        return [k for k in self.batches if not self.bases or k > self.bases[-1]]

    def load(self, lines: DataFrame) -> int:
        """Index those of ``lines(line_id, file_id, line, read_at)`` that are new; returns how many.

        One pass over the new lines, whatever days they are of.
        """
        new = lines.select("line_id", "file_id", "line", "read_at")
        known = self._tables()
        if known is not None:  # compare ids alone, then read the text of the few new lines
            seen = known.filter(F.col("line_id").isNotNull()).select("line_id")
            fresh = saved(lines.select("line_id").join(seen, "line_id", "left_anti").distinct(), "new-line-ids")
            new = new.join(broadcast_if_small(fresh), "line_id", "left_semi")
        new = cs.distinct_lines(new.join(self.visible, "file_id"), earliest_read=True)
        new = new.withColumn("day", utc_day("read_at"))
        words = ix.line_words(new, keep=("day", "doc")).groupBy("day", "word", "doc").agg(F.count(F.lit(1)).alias("tf"))
        key = f"{len(self.batches) + 1:08d}"
        path = f"{self.state}/batches/batch={key}"
        _stored(new.select("line_id"), words).write.mode("overwrite").parquet(path)
        self.done.add("batch", key)
        self.batches.append(key)
        if self.compact_every and len(self._since_base()) >= self.compact_every:
            self.compact()
        return self.spark.read.schema(STORED).parquet(path).filter(F.col("line_id").isNotNull()).count()

    def compact(self) -> None:
        """Merge the newest base and the later loads into a new base."""
        known = self._tables()
        if known is None or not self.batches:
            return
        upto = self.batches[-1]
        ids = known.filter(F.col("line_id").isNotNull()).select("line_id")
        _stored(ids, self.postings()).write.mode("overwrite").parquet(f"{self.state}/bases/upto={upto}")
        self.done.add("base", upto)
        self.bases.append(upto)

    def postings(self) -> DataFrame:
        """Current postings ``(word, doc, tf)``: newest base plus the loads after it."""
        known = self._tables()
        if known is None:
            return self.spark.createDataFrame([], "word string, doc string, tf bigint")
        d = known.filter(F.col("word").isNotNull())
        return d.groupBy("word", "doc").agg(F.sum("tf").cast("bigint").alias("tf"))


def _stored(ids: DataFrame, postings: DataFrame) -> DataFrame:
    """Line ids and postings as rows of one table; each row has either."""
    empty = ids.sparkSession.createDataFrame([], STORED)
    return empty.unionByName(ids, allowMissingColumns=True).unionByName(postings, allowMissingColumns=True)


def file_generations(files: DataFrame) -> DataFrame:
    """Listing rows with ``gen``: the place of each version of a path, lowest version first.

    A lower version that is listed late never replaces a higher one.
    """
    order = Window.partitionBy("path").orderBy("version")
    return cs.document_names(files).withColumn("gen", F.row_number().over(order))


def merged_postings(store: DataFrame, change: DataFrame, docs: DataFrame) -> DataFrame:
    """``store(word, doc, tf)`` with the counts of ``change`` added; postings that reach zero are left out.

    ``docs(doc)`` names every document of the change. Postings of all others pass without a shuffle.
    """
    changed = broadcast_if_small(docs.select(F.col("doc").alias("changed")).distinct())
    same = F.col("doc").eqNullSafe(F.col("changed"))
    merged = store.join(changed, same, "left_semi").unionByName(change).groupBy("word", "doc").agg(F.sum("tf").cast("bigint").alias("tf"))
    return merged.filter(F.col("tf") != 0).unionByName(store.join(changed, same, "left_anti"))


def refresh_by_file_version(spark: SparkSession, lines: DataFrame, files: DataFrame, state_dir: str) -> DataFrame:
    """Apply file versions generation by generation to a stored ``(word, doc, tf)`` table.

    Generation g holds each path's g-th version. Applying it adds the postings of the new
    non-hidden versions and subtracts those of the versions they replace, merges the change
    into the stored table by ``(word, doc)``, and deletes postings whose count reaches zero. Words
    are counted once for each file; generations only add and subtract these counts. Each
    generation's table is written to ``<state>/gen=<g>``; a rerun skips generations recorded as
    complete and writes the others anew.
    """
    done = CompletedSteps(spark, f"{state_dir.rstrip('/')}/done")
    complete = set(done.of("generation"))
    gens = file_generations(files).persist()
    try:
        n_gen = gens.agg(F.max("gen")).first()[0] or 0
        read = broadcast_if_small(gens.filter(~F.col("hidden")).select("file_id"))
        text = cs.lines_once(lines.select("line_id", "file_id", "line").join(read, "file_id", "left_semi"))
        by_file = ix.line_words(text, keep=("file_id",)).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("tf"))
        by_file = saved(by_file, "words-by-file") if len(complete) < n_gen else None
        store = spark.createDataFrame([], "word string, doc string, tf bigint")
        for g in range(1, n_gen + 1):
            path = f"{state_dir.rstrip('/')}/gen={g}"
            if str(g) in complete:
                store = spark.read.schema(store.schema).parquet(path)
                continue
            new_v = gens.filter((F.col("gen") == g) & ~F.col("hidden")).select("file_id", "doc", "path")
            old_v = (
                gens.filter((F.col("gen") == g - 1) & ~F.col("hidden"))
                .join(gens.filter(F.col("gen") == g).select("path"), "path", "left_semi")
                .select("file_id", "doc")
            )
            signs = new_v.select("file_id", "doc", F.lit(1).alias("sign")).unionByName(old_v.withColumn("sign", F.lit(-1)))
            change = by_file.join(broadcast_if_small(signs), "file_id").select("word", "doc", (F.col("tf") * F.col("sign")).alias("tf"))
            merged_postings(store, change, signs.select("doc")).write.mode("overwrite").parquet(path)
            done.add("generation", str(g))
            store = spark.read.schema(store.schema).parquet(path)
        return store
    finally:
        gens.unpersist()


def parse_index_text(text: DataFrame) -> DataFrame:
    """Index lines back to postings, with a ``reason`` for lines that do not check out.

    Input ``line``; output one row per line with ``word``, ``df``, ``postings`` (array of
    struct<doc, tf>) and ``reason`` (null for a good line). A posting is `` (doc, tf)``; the
    document name ends at the last ', ' before ')'. A line is rejected when it does not have
    the shape ``word<TAB>: df :`` followed by postings, when a tf is not a positive integer,
    or when df differs from the number of postings.
    """
    line = F.col("line")
    word = F.substring_index(line, "\t", 1)
    head = F.regexp_extract(line, r"^[^\t]*\t: ([0-9]+) :", 0)
    df = F.regexp_extract(line, r"^[^\t]*\t: ([0-9]+) :", 1)
    rest = F.substring(line, F.length(head) + 1, 1 << 30)
    items = F.regexp_extract_all(rest, F.lit(r" \(([^)]*)\)"), 1)
    parsed = F.transform(
        items,
        lambda it: F.struct(
            F.regexp_extract(it, r"^(.*), ([^,]*)$", 1).alias("doc"),
            F.regexp_extract(it, r"^(.*), ([^,]*)$", 2).alias("tf_text"),
        ),
    )
    rebuilt = F.array_join(F.transform(items, lambda it: F.concat(F.lit(" ("), it, F.lit(")"))), "")
    bad_tf = F.exists(parsed, lambda p: ~p["tf_text"].rlike(r"^[1-9][0-9]*$"))
    reason = (
        F.when(head == "", F.lit("bad_header"))
        .when(rebuilt != rest, F.lit("bad_posting"))
        .when(bad_tf, F.lit("bad_tf"))
        .when(F.size(items) != df.try_cast("bigint"), F.lit("df_mismatch"))
    )
    postings = F.transform(parsed, lambda p: F.struct(p["doc"].alias("doc"), p["tf_text"].try_cast("bigint").alias("tf")))
    return text.select(line, word.alias("word"), df.try_cast("bigint").alias("df"), postings.alias("postings"), reason.alias("reason"))
