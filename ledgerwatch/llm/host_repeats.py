"""Host-level repeated text statistics, aggregated from per-partition suffix arrays.

Only counts and summaries are shuffled between a host's partitions, not page data. There are three steps:

1. Page layouts determine which slot contains the article body, and which partition counts a page that is duplicated
   across partitions.
2. Each partition emits the runs that are frequent in its suffix array. A run that is common on the host gets at least
   half of its required page count from such partitions, so there are no false negatives, and each host has only a few
   pages' worth of candidates.
3. Each partition counts the candidates and all runs outside the article body. The totals match those of a single suffix
   array over the entire host.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.html_runs import (
    Blocks,
    ExtractionSettings,
    HostStats,
    frequent_runs,
    outlines,
    run_counts,
)
from ledgerwatch.llm.staging import materialize

PARTITION_KEYS = ("host", "part")

_PAGE_LAYOUT_SCHEMA = "host string, part bigint, version bigint, slots array<struct<slot: bigint, content: bigint, size: bigint>>"
_RUN_COUNT_SCHEMA = "host string, part bigint, run bigint, n_pages bigint"


def compute_host_stats(
    partitions: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Compute the ``HostStats`` for each partition, as rows of ``host``, ``part``, ``fact`` and ``value``."""

    def summarize(
        summary_fn: Callable[..., Mapping], stats: DataFrame, schema: str
    ) -> DataFrame:
        return apply_with_host_stats(
            partitions,
            stats,
            lambda partition, host_stats: _summarize_partition(
                partition, summary_fn, host_stats, settings
            ),
            schema,
        )

    pages = materialize(
        partitions.groupBy(*PARTITION_KEYS).applyInArrow(
            lambda partition: _summarize_partition(partition, outlines),
            _PAGE_LAYOUT_SCHEMA,
        ),
        "page-outlines",
    )
    versions = pages.groupBy("host", "version").agg(
        F.min("part").alias("owner"), F.first("slots").alias("slots")
    )
    versions = materialize(versions, "page-versions")
    hosts = materialize(_summarize_hosts(versions), "hosts")
    host_partitions = pages.select(*PARTITION_KEYS).distinct().join(hosts, "host")
    layout_stats = materialize(
        _compute_layout_stats(pages, versions, host_partitions, settings),
        "host-layouts",
    )

    partial_counts = (
        summarize(frequent_runs, layout_stats, _RUN_COUNT_SCHEMA)
        .groupBy("host", "run")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    candidates = partial_counts.join(hosts, "host").filter(
        2 * F.col("n_pages") >= _min_page_count(2, settings.common_share)
    )
    candidates = materialize(
        candidates.groupBy("host").agg(F.collect_list("run").alias("runs")),
        "candidate-runs",
    )
    candidate_stats = _to_stat_rows(
        host_partitions.join(candidates, "host"), "candidate_runs", F.explode("runs")
    )

    counts = materialize(
        summarize(
            run_counts,
            layout_stats.union(candidate_stats),
            f"{_RUN_COUNT_SCHEMA}, aside boolean, slot bigint",
        ),
        "run-counts",
    )
    return layout_stats.union(
        materialize(_compute_run_stats(counts, hosts, settings), "host-repeats")
    )


def apply_with_host_stats(
    partitions: DataFrame,
    stats: DataFrame,
    partition_fn: Callable[[pa.Table, HostStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's pages and ``HostStats``. Only the statistics are shuffled."""

    def process_cogroup(partition: pa.Table, stats_table: pa.Table) -> pa.Table:
        values = (
            stats_table["value"]
            .filter(pc.equal(stats_table["fact"], stat_name))
            .to_numpy()
            for stat_name in HostStats._fields
        )
        return partition_fn(partition, HostStats(*values))

    return (
        partitions.groupBy(*PARTITION_KEYS)
        .cogroup(stats.groupBy(*PARTITION_KEYS))
        .applyInArrow(process_cogroup, schema)
    )


def _summarize_partition(
    partition: pa.Table, summary_fn: Callable[..., Mapping], *args: object
) -> pa.Table:
    """Apply ``summary_fn`` to a partition's blocks and prepend the partition key columns to the result."""
    summary = pa.table(summary_fn(Blocks.of(partition), *args))
    for index, name in enumerate(PARTITION_KEYS):
        summary = summary.add_column(
            index, name, pa.repeat(partition[name][0], len(summary))
        )
    return summary


def _summarize_hosts(versions: DataFrame) -> DataFrame:
    """Return each host's distinct page count and the slot with the most text after deduplicating content."""
    contents = versions.select("host", F.inline("slots")).filter("size > 0").distinct()
    sizes = contents.groupBy("host", "slot").agg(F.sum("size").alias("size"))
    body_slots = sizes.groupBy("host").agg(
        F.max(F.struct("size", "slot"))["slot"].alias("body_slot")
    )
    return (
        versions.groupBy("host")
        .agg(F.count("*").alias("n_versions"))
        .join(body_slots, "host", "left")
    )


def _compute_layout_stats(
    pages: DataFrame,
    versions: DataFrame,
    host_partitions: DataFrame,
    settings: ExtractionSettings,
) -> DataFrame:
    slot = F.explode("slots.slot").alias("slot")
    frequent_slots = (
        versions.select("host", slot)
        .groupBy("host", "slot")
        .count()
        .filter(F.col("count") >= settings.marked_pages)
    )
    duplicates = pages.join(versions.drop("slots"), ["host", "version"]).filter(
        "part != owner"
    )
    return (
        _to_stat_rows(host_partitions, "n_versions", "n_versions")
        .union(
            _to_stat_rows(
                host_partitions.filter("body_slot is not null"),
                "body_slot",
                "body_slot",
            )
        )
        .union(_to_stat_rows(duplicates, "counted_elsewhere", "version"))
        .union(
            _to_stat_rows(
                pages.select(*PARTITION_KEYS, slot)
                .distinct()
                .join(frequent_slots, ["host", "slot"]),
                "usual_slots",
                "slot",
            )
        )
    )


def _compute_run_stats(
    counts: DataFrame, hosts: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Aggregate run counts by host, classify runs and slots, and join the results back to their partitions."""
    total = F.col("total")
    outside_body = F.col("aside")
    totals = materialize(
        counts.groupBy("host", "run", "slot").agg(F.sum("n_pages").alias("total")),
        "run-totals",
    )
    conditions = {
        "shared_runs": outside_body,
        "common_runs": ~outside_body
        & (total >= _min_page_count(2, settings.common_share)),
        "sitewide_runs": ~outside_body
        & (total >= _min_page_count(settings.sitewide_pages, settings.sitewide_share)),
        "marked_runs": ~outside_body
        & (total >= _min_page_count(settings.marked_pages, settings.sitewide_share)),
    }
    matching_stats = F.array_compact(
        F.array(
            *(
                F.when(condition, stat_name)
                for stat_name, condition in conditions.items()
            )
        )
    )
    repeated_runs = counts.join(
        totals.filter(total > 1).drop("slot"), ["host", "run"]
    ).join(hosts, "host")

    is_template = F.sum(F.when(total > 1, total)) >= settings.slot_coverage * F.sum(
        total
    )
    templates = (
        totals.groupBy("host", "slot")
        .agg(is_template.alias("is_template"))
        .filter("is_template")
    )
    template_slots = (
        counts.select(*PARTITION_KEYS, "slot")
        .distinct()
        .join(templates, ["host", "slot"])
    )
    return _to_stat_rows(template_slots, "template_slots", "slot").union(
        repeated_runs.select(*PARTITION_KEYS, F.explode(matching_stats), "run")
    )


def _min_page_count(min_pages: int, min_fraction: float) -> Column:
    return F.greatest(F.lit(min_pages), min_fraction * F.col("n_versions"))


def _to_stat_rows(df: DataFrame, stat_name: str, value: Column | str) -> DataFrame:
    return df.select(*PARTITION_KEYS, F.lit(stat_name), value).toDF(
        *PARTITION_KEYS, "fact", "value"
    )
