"""Command-line interface: ``python -m pagesieve <mode> [options]``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesieve.jobs import languages, maintenance, manifest, outputs
from pagesieve.jobs.corpus import IncrementalCorpus, CorpusReader
from pagesieve.jobs.dedup import deduplicate_store
from pagesieve.jobs.ingest import BACKFILL_BATCH_FILES, IngestJob
from pagesieve.operators import (
    chains,
    chunks,
    cluster_reports,
    copies,
    counts,
    features,
    matching,
    minhash,
    pairs,
    sites,
    vocabulary,
)
from pagesieve.operators.builtin_detector import BuiltinDetector
from pagesieve.operators.language import LanguageDetector, ProfileDetector
from pagesieve.session import get_session
from pagesieve.sources.download import Downloader
from pagesieve.sources.filesystem import HadoopPath, require_disjoint_paths
from pagesieve.sources.lines import read_lines
from pagesieve.sources.staging import StagingFolder
from pagesieve.sources.store import UncheckedStore
from pagesieve.sources.tables import write_table
from pagesieve.streaming.crawl import ingest_crawl
from pagesieve.streaming.ingest import ArchiveStream
from pagesieve.streaming.runner import DEFAULT_INTERVAL_SECONDS, DEFAULT_MAX_FILES

Options = argparse.Namespace

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "languages": counts.language_counts,
    "batches": counts.batch_counts,
    "sites": sites.summarize_sites,
    "archives": chunks.source_file_stats,
    "lengths": vocabulary.length_summary,
    "top-tokens": vocabulary.top_tokens,
    "token-frequencies": vocabulary.frequencies,
    "vocabulary-size": vocabulary.estimate_distinct_counts,
    "hash-collisions": features.collision_report,
    "equal-sets": copies.group_identical_token_sets,
    "versions": copies.version_distances,
    "pairs": pairs.find_url_pairs,
    "cross-language": pairs.find_cross_language_pairs,
    "thresholds": pairs.threshold_sweep,
    "minhash-recall": minhash.table_recall,
    "minhash-load": minhash.bucket_load,
    "savings": cluster_reports.summarize_dedup_savings,
    "yield": cluster_reports.yield_by_day,
    "cluster-sizes": cluster_reports.size_distribution,
    "largest-clusters": cluster_reports.largest_clusters,
    "survivor-map": cluster_reports.map_pages_to_survivors,
    "chains": chains.compute_chain_depths,
}


def main(argv: Sequence[str], spark: SparkSession | None = None) -> int:
    """Run a subcommand, creating a SparkSession if none is given, and return the exit code."""
    parser, modes = _build_parser()
    if not argv or argv[0].lower() not in (*modes, "-h", "--help"):
        parser.print_help(sys.stderr)
        return 1
    options = parser.parse_args([argv[0].lower(), *argv[1:]])
    session = spark or get_session()
    try:
        if "input" in options and not HadoopPath(session, options.input).exists():
            print(f"There is no store at {options.input}", file=sys.stderr)
            return 1
        options.run(session, options)
        return 0
    finally:
        if spark is None:
            session.stop()


def _run_raw(spark: SparkSession, options: Options) -> None:
    """Ingest archives as they arrive in the staging folder."""
    stream = _stream(spark, options)
    if options.corpus:
        stream = stream.merging_into(
            IncrementalCorpus(spark, options.corpus, _matching(options))
        )
    if options.drain:
        stream.drain()
    else:
        stream.start(options.interval).awaitTermination()


def _run_consumed(spark: SparkSession, options: Options) -> None:
    """Print the staged archives that are safely ingested and can be deleted, one per line."""
    for row in IngestJob(spark, options.output).disposable_archives().toLocalIterator():
        print(row.file_path)


def _run_fetch(spark: SparkSession, options: Options) -> None:
    """Download and ingest the chunks of a manifest that are not yet in the processed log."""
    ingest_job = _build_ingest(spark, options)
    results = manifest.ingest_manifest(
        *_resolve_chunk_source(spark, options), ingest_job, options.max_files
    )
    results.groupBy("status").count().show()


def _run_crawl(spark: SparkSession, options: Options) -> None:
    """Like fetch, but through a bounded staging folder that a stream drains meanwhile."""
    _show_dataframe(
        ingest_crawl(*_resolve_chunk_source(spark, options), _stream(spark, options)),
        options,
    )


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Ingest a folder of archives without a stream."""
    files = StagingFolder.at(spark, options.staging).read()
    _build_ingest(spark, options).backfill(files, options.max_files)


def _run_dedup(spark: SparkSession, options: Options) -> None:
    """Remove near-duplicates within each language of a store."""
    source, target = options.input, options.output
    deduplicate_store(
        spark, source, target, _matching(options), options.languages, options.members
    )


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge a store of new documents into a growing deduplicated corpus."""
    corpus = IncrementalCorpus(spark, options.corpus, _matching(options))
    corpus.merge(_read_documents(spark, options), options.batch)


def _run_export(spark: SparkSession, options: Options) -> None:
    """Write a growing corpus as a plain store of its survivors, each with all its urls."""
    CorpusReader(spark, options.corpus).export(options.output)


def _run_train(spark: SparkSession, options: Options) -> None:
    """Train language profiles from a Parquet table with language and sample_text."""
    require_disjoint_paths(spark, options.samples, options.model)
    languages.train(spark.read.parquet(options.samples), options.model)


def _run_relabel(spark: SparkSession, options: Options) -> None:
    """Copy a store under new language labels."""
    documents = _read_documents(spark, options)
    _show_dataframe(
        languages.relabel(documents, _load_detector(spark, options), options.output),
        options,
    )


def _run_repair(spark: SparkSession, options: Options) -> None:
    """Copy a store without the rows that were ingested more than once."""
    maintenance.repair_store(_read_documents(spark, options), options.output)


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Copy a store into few large files."""
    maintenance.compact_store(_read_documents(spark, options), options.output)
    _show_dataframe(
        maintenance.compare_file_stats(spark, options.input, options.output), options
    )


def _run_report(spark: SparkSession, options: Options) -> None:
    """Print a report on a store, or write all of it as Parquet."""
    report = REPORTS[options.name](_read_documents(spark, options))
    _show_dataframe(
        write_table(report, options.output) if options.output else report, options
    )


def _run_show(spark: SparkSession, options: Options) -> None:
    """Print the first rows of the counts and of the store."""
    ingest_job = IngestJob(spark, options.output)
    outputs.preview(
        spark, ingest_job.counts_folder, ingest_job.store_folder, options.rows
    )


def _read_documents(spark: SparkSession, options: Options) -> DataFrame:
    """Read the input store, logging and skipping unreadable files."""
    if getattr(options, "output", None):
        require_disjoint_paths(spark, options.input, options.output)
    documents, _ = UncheckedStore.at(spark, options.input).checked()
    return documents


def _load_detector(spark: SparkSession, options: Options) -> LanguageDetector:
    return (
        ProfileDetector.load(spark, options.model)
        if options.model
        else BuiltinDetector()
    )


def _build_ingest(spark: SparkSession, options: Options) -> IngestJob:
    language_filter = None if options.all_languages else options.languages
    ingest_job = IngestJob(
        spark,
        options.output,
        _load_detector(spark, options),
        language_filter,
        options.statistics,
    )
    # Create the store up front so downstream modes can tell an empty ingest from a mistyped path.
    HadoopPath(spark, ingest_job.store_folder).make_folder()
    return ingest_job


def _stream(spark: SparkSession, options: Options) -> ArchiveStream:
    staging = StagingFolder.at(spark, options.staging)
    checkpoint = options.checkpoint or f"{options.output}/checkpoint"
    return ArchiveStream(
        staging, _build_ingest(spark, options), checkpoint, options.max_files
    )


def _resolve_chunk_source(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, str, manifest.Fetch]:
    """Return the manifest lines, the processed log path and the chunk fetcher."""
    downloader = Downloader(options.base_url, options.connections, options.attempts)
    if options.manifest:
        lines = read_lines(spark, options.manifest)
    else:
        lines = manifest.download_manifest(spark, downloader, options.remote_manifest)
    return (
        lines,
        options.log or f"{options.output}/processed_log",
        manifest.make_download_fetcher(downloader),
    )


def _matching(options: Options) -> matching.JaccardMatching:
    if options.approximate:
        return matching.MinHashMatching(
            options.threshold, options.features, options.tables
        )
    return matching.JaccardMatching(options.threshold)


def _show_dataframe(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=60)


def _build_parser() -> tuple[argparse.ArgumentParser, list[str]]:
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--model", help="trained profiles, in place of the built-in detector"
    )

    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[model_parser])
    add_arg = ingest_parser.add_argument
    add_arg(
        "--output", default="output", help="folder for the counts, documents and ledger"
    )
    add_arg(
        "--languages",
        nargs="+",
        default=counts.PRESET_LANGUAGES,
        help="the languages to store",
    )
    add_arg(
        "--all-languages",
        action="store_true",
        help="store every page, even without a language",
    )
    add_arg(
        "--statistics",
        action="store_true",
        help="store token counts, and keep language totals",
    )

    stream_parser = argparse.ArgumentParser(add_help=False)
    add_arg = stream_parser.add_argument
    add_arg(
        "--staging", default="output/staging", help="folder to watch for *.wet.gz files"
    )
    add_arg(
        "--checkpoint", help="the stream's checkpoint; OUTPUT/checkpoint if not given"
    )
    add_arg(
        "--max-files",
        type=int,
        help="most archives per batch; else 1000, or more small ones",
    )

    fetch_parser = argparse.ArgumentParser(add_help=False)
    add_arg = fetch_parser.add_argument
    add_arg(
        "--base-url",
        required=True,
        help="the address that the chunk paths are relative to",
    )
    add_arg(
        "--log", help="folder of the processed log; OUTPUT/processed_log if not given"
    )
    add_arg(
        "--connections",
        type=int,
        default=Downloader.connections,
        help="parallel downloads",
    )
    add_arg("--attempts", type=int, default=Downloader.attempts, help="tries per chunk")
    add_arg = fetch_parser.add_mutually_exclusive_group(required=True).add_argument
    add_arg("--manifest", help="list of chunk paths, plain or *.gz")
    add_arg("--remote-manifest", help="path of such a list below the base address")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", default="output/documents", help="the store to read"
    )

    copy_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    copy_parser.add_argument("--output", required=True, help="the store to write")

    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument("--rows", type=int, default=50, help="rows to print")

    matching_parser = argparse.ArgumentParser(add_help=False)
    add_arg = matching_parser.add_argument
    add_arg(
        "--threshold",
        type=float,
        default=matching.DEFAULT_THRESHOLD,
        help="Jaccard distance",
    )
    add_arg("--approximate", action="store_true", help="match by min-hashes")
    add_arg(
        "--features",
        type=int,
        default=matching.DEFAULT_FEATURES,
        help="hashed features",
    )
    add_arg(
        "--tables", type=int, default=matching.DEFAULT_TABLES, help="min-hash tables"
    )

    parser = argparse.ArgumentParser(prog="pagesieve")
    subparsers = parser.add_subparsers(title="modes")

    def add_mode(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_mode("raw", _run_raw, ingest_parser, stream_parser, matching_parser)
    add_arg(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds per batch",
    )
    add_arg(
        "--drain", action="store_true", help="end once the staged archives are done"
    )
    add_arg("--corpus", help="also merge every batch into this deduplicated corpus")

    add_arg = add_mode("consumed", _run_consumed)
    add_arg("--output", default="output", help="the output folder of an ingest")

    add_arg = add_mode("fetch", _run_fetch, ingest_parser, fetch_parser)
    add_arg(
        "--max-files",
        type=int,
        default=DEFAULT_MAX_FILES,
        help="archives per batch, roughly",
    )

    add_mode(
        "crawl", _run_crawl, ingest_parser, fetch_parser, stream_parser, display_parser
    )

    add_arg = add_mode("backfill", _run_backfill, ingest_parser)
    add_arg("--staging", required=True, help="folder with *.wet.gz files")
    add_arg(
        "--max-files",
        type=int,
        default=BACKFILL_BATCH_FILES,
        help="mean archives per batch",
    )

    add_arg = add_mode("dedup", _run_dedup, input_parser, matching_parser)
    add_arg("--output", default="output/deduplicated", help="the store to write")
    add_arg("--languages", nargs="+", help="redo only these languages")
    add_arg(
        "--members", help="write one row per page to this store, in place of all_urls"
    )

    add_arg = add_mode("merge", _run_merge, input_parser, matching_parser)
    add_arg("--corpus", required=True, help="folder of the growing corpus")
    add_arg(
        "--batch",
        required=True,
        help="a name for this batch; a name is merged only once",
    )

    add_arg = add_mode("export", _run_export)
    add_arg("--corpus", required=True, help="folder of the growing corpus")
    add_arg("--output", required=True, help="the store to write")

    add_arg = add_mode("train", _run_train)
    add_arg("--samples", required=True, help="the labelled texts")
    add_arg("--model", required=True, help="folder for the profiles")

    add_mode("relabel", _run_relabel, copy_parser, model_parser, display_parser)
    add_mode("repair", _run_repair, copy_parser)
    add_mode("compact", _run_compact, copy_parser, display_parser)

    add_arg = add_mode("report", _run_report, input_parser, display_parser)
    add_arg("name", choices=REPORTS)
    add_arg("--output", help="folder for the whole report")

    add_arg = add_mode("show", _run_show)
    add_arg("--output", default="output", help="the output folder of an ingest")
    add_arg("--rows", type=int, default=5, help="rows to print of each")
    return parser, list(subparsers.choices)
