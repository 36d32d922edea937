"""Burst detection for breaking news: periods in which a term appears far more often than in the archive.

A term's *run* is a session of messages that contain it, each published within a maximum gap of the previous one.
Messages arrive in ``received_at`` order and count only if received within a maximum delay of publication.
The latest arrival therefore sets a watermark (``horizon``) on publication time, and a run that
ends more than one gap before the watermark is final. Spark's built-in session windows would derive the
watermark from publication times, so a single future-dated article would close every run.

State is stored in three tables, so that a term found in every message cannot overload one task: the open runs,
their term occurrences (``uses``), and the messages near the watermark. Each batch commits a new state version,
and a running job deletes the tables it wrote once neither of the two latest versions references them.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
)

from topicmill.functions.times import MICROS_PER_HOUR, round_down
from topicmill.operators.counts import document_frequency
from topicmill.operators.joins import lookup_join, bloom_prefilter
from topicmill.operators.ordering import number_rows
from topicmill.operators.words import WordList, explode_distinct_terms, to_documents
from topicmill.session import run_concurrently
from topicmill.sources import filesystem
from topicmill.sources.scratch import SizedFrame, materialize, measure_size, store
from topicmill.sources.tables import SCHEMAS, frame_from_rows
from topicmill.sources.versions import list_committed_versions, new_version
from topicmill.streaming.running_table import MergeOnReadTable

BURSTS_SCHEMA = "term string, burst_start timestamp, burst_end timestamp, n_messages bigint, n_docs bigint, lift double"

# Times are epoch microseconds. n_before and n_through count all messages published before a run and up to its end.
_RUNS_SCHEMA = "term string, first bigint, last bigint, n_messages bigint, n_before bigint, n_through bigint"
_OCCURRENCES_SCHEMA = "term string, at bigint, doc_id bigint"
_RECENT_MESSAGES_SCHEMA = "message_id bigint, at bigint"

# Compact the occurrences only once this fraction belongs to closed runs, to amortize the cost of the rewrite.
MAX_STALE_FRACTION = 0.1


@dataclass(frozen=True)
class BurstRule:
    """Burst thresholds. A run's lift is its term's share of feed messages divided by its share of archive documents."""

    gap_hours: int = 6
    max_delay_hours: int = 24
    min_docs: int = 3
    min_lift: float = 10.0


@dataclass(frozen=True)
class _BurstState:
    """State manifest: the watermark, relative table paths, and counts such as messages evicted from ``recent``."""

    horizon: int = -(2**62)
    n_forgotten: int = 0
    n_stored_uses: int = 0
    runs: list[str] = field(default_factory=list)
    uses: list[str] = field(default_factory=list)
    recent: list[str] = field(default_factory=list)

    @property
    def parts(self) -> set[str]:
        return {*self.runs, *self.uses, *self.recent}


def merge_runs(runs: DataFrame, occurrences: DataFrame, gap: int) -> DataFrame:
    """Sessionize new term occurrences, extending, merging or starting runs.

    Occurrences in the same time bucket always share a run, so they are pre-aggregated to one row per term
    and bucket before the window functions are applied.
    """
    buckets = occurrences.groupBy(
        "term", round_down(col("at"), gap + 1).alias("slot")
    ).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        count("*").alias("n_messages"),
    )
    term_window = Window.partitionBy("term").orderBy("first", "last", "slot")
    previous_end = F.max("last").over(
        term_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.unionByName(buckets, allowMissingColumns=True)
        .withColumn("begins", coalesce(col("first") - previous_end > gap, lit(True)))
        .withColumn(
            "run_no",
            count_if("begins").over(
                term_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("term", "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_messages").alias("n_messages"),
            min_by("n_before", "first").alias("n_before"),
        )
        .drop("run_no")
    )


class WordBurstDetector:
    """Detects bursts and writes each one once it is final; see :data:`BURSTS_SCHEMA`.

    Each distinct message counts once, including corrections. A message is quarantined if it has no publication
    time, exceeds the maximum delay, or was published before the watermark. The last case arises only from a
    late redelivery, or if the feed isn't read in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_docs: DataFrame,
        stop_list: WordList,
        criteria: BurstRule = BurstRule(),
    ):
        self._spark = spark
        self._folder = folder
        self._stop_list = stop_list
        self._rule = criteria
        self._gap = criteria.gap_hours * MICROS_PER_HOUR
        self._max_delay = criteria.max_delay_hours * MICROS_PER_HOUR
        doc_freqs, self._n_archived = run_concurrently(
            spark, lambda: store(document_frequency(archive_docs)), archive_docs.count
        )
        self._frequencies = doc_freqs.frame
        common_terms = doc_freqs.frame.where(
            self._lift(lit(1), lit(1)) < criteria.min_lift
        )
        self._common_words = store(common_terms.select("term"))
        self._bursts = MergeOnReadTable(spark, f"{folder}/bursts", BURSTS_SCHEMA)
        self._set_aside = MergeOnReadTable(
            spark, f"{folder}/set_aside", SCHEMAS["article_feed"]
        )
        self._last_batch, self._state = self._load_state()
        self._own_parts: set[str] = set()

    def _load_state(self) -> tuple[int, _BurstState]:
        versions = list_committed_versions(self._spark, f"{self._folder}/state")
        if not versions:
            return -1, _BurstState()
        manifest = filesystem.read_metadata_file(
            self._spark, f"{versions[max(versions)]}/manifest.json"
        )
        return max(versions), _BurstState(**json.loads(manifest))

    def _scan(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return frame_from_rows(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/state/{part}" for part in parts)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of messages into the runs, and write any newly closed runs that qualify as bursts."""
        if batch_id <= self._last_batch:
            return
        old_state = self._state
        event_time = unix_micros("published_at")
        is_on_time = (unix_micros("received_at") - event_time <= self._max_delay) & (
            event_time >= old_state.horizon
        )
        new_messages, max_received_at, _ = run_concurrently(
            self._spark,
            lambda: self._unseen(
                batch.where(is_on_time).select(
                    "message_id", event_time.alias("at"), "doc_id", "text"
                )
            ),
            lambda: batch.select(unix_micros(F.max("received_at"))).first()[0],
            lambda: self._set_aside.apply(
                batch_id, batch.where(~is_on_time.eqNullSafe(True))
            ),
        )
        watermark = (
            old_state.horizon
            if max_received_at is None
            else max(old_state.horizon, max_received_at - self._max_delay)
        )
        with new_version(
            self._spark, f"{self._folder}/state", batch_id
        ) as version_path:
            new_state = self._advance(
                new_messages,
                watermark,
                batch_id,
                version=version_path.rpartition("/")[2],
            )
            filesystem.write_note(
                self._spark,
                f"{version_path}/manifest.json",
                json.dumps(asdict(new_state)),
            )
        self._last_batch, self._state = batch_id, new_state
        for part in self._own_parts - old_state.parts - new_state.parts:
            filesystem.delete_owned_folder(self._spark, f"{self._folder}/state/{part}")
            self._own_parts.remove(part)

    def _advance(
        self, new_messages: DataFrame, watermark: int, batch_id: int, version: str
    ) -> _BurstState:
        """Write the next version's state tables and the bursts finalized by the new watermark."""
        old_state = self._state
        cutoff = watermark - self._gap
        messages = self._scan(old_state.recent, _RECENT_MESSAGES_SCHEMA).union(
            new_messages.select("message_id", "at")
        )
        new_occurrences, recent_messages, running_totals = run_concurrently(
            self._spark,
            lambda: self._write(self._uses_in(new_messages), f"{version}/new_uses"),
            lambda: self._write(
                messages.where(col("at") >= cutoff), f"{version}/recent"
            ),
            lambda: _compute_running_totals(messages, old_state.n_forgotten),
        )
        merged_runs = merge_runs(
            self._scan(old_state.runs, _RUNS_SCHEMA), new_occurrences.frame, self._gap
        )
        runs = materialize(
            _update_run_totals(merged_runs, running_totals, old_state.horizon)
        )
        is_open = col("last") >= cutoff
        occurrence_parts = [*old_state.uses, f"{version}/new_uses"]
        n_occurrences = old_state.n_stored_uses + new_occurrences.n_rows
        occurrences = self._scan(occurrence_parts, _OCCURRENCES_SCHEMA)

        def write_open_runs() -> tuple[list[str], int]:
            open_runs = self._write(
                runs.where(is_open),
                f"{version}/runs",
                n_uses="coalesce(sum(n_messages), 0)",
            )
            if open_runs.totals["n_uses"] > (1 - MAX_STALE_FRACTION) * n_occurrences:
                return occurrence_parts, n_occurrences
            compacted = self._write(
                _filter_occurrences_in_runs(occurrences, open_runs).select(
                    occurrences.columns
                ),
                f"{version}/uses",
            )
            return [f"{version}/uses"], compacted.n_rows

        def write_closed_runs() -> None:
            self._bursts.apply(
                batch_id, self._bursts_among(runs.where(~is_open), occurrences)
            )

        (retained_parts, n_retained), _ = run_concurrently(
            self._spark, write_open_runs, write_closed_runs
        )
        n_evicted = (
            running_totals.totals["n_messages"] or old_state.n_forgotten
        ) - recent_messages.n_rows
        return _BurstState(
            watermark,
            n_evicted,
            n_retained,
            [f"{version}/runs"],
            retained_parts,
            [f"{version}/recent"],
        )

    def _write(self, df: DataFrame, part: str, **agg_exprs: str) -> SizedFrame:
        table = store(df, f"{self._folder}/state/{part}", **agg_exprs)
        self._own_parts.add(part)
        return table

    def _unseen(self, messages: DataFrame) -> DataFrame:
        seen_messages = self._scan(self._state.recent, _RECENT_MESSAGES_SCHEMA)
        return materialize(
            messages.dropDuplicates(["message_id"]).join(
                seen_messages, "message_id", "left_anti"
            )
        )

    def _lift(self, n_with_term: Column, n_total: Column) -> Column:
        expected = n_total.cast("double") * (coalesce("doc_freq", lit(0)) + 1)
        return n_with_term.cast("double") * (self._n_archived + 1) / expected

    def _uses_in(self, messages: DataFrame) -> DataFrame:
        """Extract each message's distinct terms, excluding those too common in the archive to ever reach ``min_lift``."""
        docs = to_documents(messages, self._stop_list, key="message_id")
        terms = lookup_join(
            explode_distinct_terms(docs), self._common_words, ["term"], "left_anti"
        )
        return terms.where(lit(self._n_archived + 1 >= self._rule.min_lift)).select(
            "term", "at", "doc_id"
        )

    def _bursts_among(self, runs: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Return the runs that qualify as bursts.

        Distinct articles are counted only for the few runs that reach ``min_lift``, using only the
        occurrences since the earliest of them started.
        """
        candidate_runs = measure_size(
            runs.where(col("n_messages") >= self._rule.min_docs)
        )
        # Prefilter to the candidates' terms so that no batch shuffles or broadcasts the whole archive vocabulary.
        doc_freqs = bloom_prefilter(self._frequencies, candidate_runs, ["term"])
        runs_with_freq = candidate_runs.frame.join(
            doc_freqs.hint("merge"), "term", "left"
        )
        runs_with_lift = runs_with_freq.withColumn(
            "lift", self._lift(col("n_messages"), expr("n_through - n_before"))
        )
        high_lift_runs = store(
            runs_with_lift.where(col("lift") >= self._rule.min_lift), since="min(first)"
        )
        return (
            _filter_occurrences_in_runs(
                occurrences.where(col("at") >= lit(high_lift_runs.totals["since"])),
                high_lift_runs,
            )
            .groupBy("term", "first", "last", "n_messages", "lift")
            .agg(count_distinct("doc_id").alias("n_docs"))
            .where(col("n_docs") >= self._rule.min_docs)
            .withColumns(
                {
                    "burst_start": timestamp_micros("first"),
                    "burst_end": timestamp_micros("last"),
                }
            )
            .select("term", "burst_start", "burst_end", "n_messages", "n_docs", "lift")
        )

    def read(self) -> DataFrame:
        """Return the finalized bursts, plus the open runs that would qualify if the feed ended now."""
        last_batch_id, state = self._load_state()
        open_bursts = self._bursts_among(
            self._scan(state.runs, _RUNS_SCHEMA),
            self._scan(state.uses, _OCCURRENCES_SCHEMA),
        )
        return self._bursts.read(before=last_batch_id + 1).union(open_bursts)

    def read_finished(self) -> DataFrame:
        """Return the finalized bursts, which no later message can change."""
        return self._bursts.read()

    def read_state(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the latest committed state: the open runs, their term occurrences and the recent messages."""
        _, state = self._load_state()
        return (
            self._scan(state.runs, _RUNS_SCHEMA),
            self._scan(state.uses, _OCCURRENCES_SCHEMA),
            self._scan(state.recent, _RECENT_MESSAGES_SCHEMA),
        )

    def read_set_aside(self) -> DataFrame:
        """Return the messages quarantined for arriving too late or having no publication time."""
        return self._set_aside.read()


def _compute_running_totals(messages: DataFrame, n_evicted: int) -> SizedFrame:
    """Compute cumulative message counts per timestamp ``at``, exclusive (``before``) and inclusive (``through``)."""
    numbered = number_rows(messages, ["at", "message_id"], "number", start=n_evicted)
    running_totals = numbered.groupBy("at").agg(
        expr("min(number) AS before"), expr("max(number) + 1 AS through")
    )
    return store(running_totals, n_messages="max(through)")


def _update_run_totals(
    runs: DataFrame, running_totals: SizedFrame, old_watermark: int
) -> DataFrame:
    """Update each run's cumulative counts. ``n_before`` is already final if the run began before the old watermark."""
    runs = lookup_join(
        runs, running_totals.select("before", first="at"), ["first"], "left"
    )
    runs = lookup_join(runs, running_totals.select("through", last="at"), ["last"])
    n_before_expr = f"if(first < {old_watermark}, n_before, before) AS n_before"
    return runs.selectExpr(
        "term", "first", "last", "n_messages", n_before_expr, "through AS n_through"
    )


def _filter_occurrences_in_runs(occurrences: DataFrame, runs: SizedFrame) -> DataFrame:
    return lookup_join(occurrences, runs, ["term"]).where("at BETWEEN first AND last")
