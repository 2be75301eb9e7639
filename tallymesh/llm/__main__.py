"""Apply one corpus operator to Parquet files: ``python -m tallymesh.llm COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymesh.llm import (
    bpe,
    decontamination,
    lexical_search,
    lines,
    mixing,
    neighbours,
    preferences,
    quality,
    secret_scan,
    simhash,
    substrings,
    warc,
    whitening,
)
from tallymesh.session import build_session
from tallymesh.sources.files import validate_disjoint_paths, overwrite_parquet


def archive_pages(spark: SparkSession, input: str, output: str) -> None:
    """Write pages to WARC archives, deduplicating payloads."""
    warc.archive_pages(spark.read.parquet(input), output)


def dedup_archives(spark: SparkSession, input: str, output: str) -> None:
    """Rewrite WARC archives, deduplicating payloads."""
    warc.deduplicate_archives(spark, input, output)


def read_archives(spark: SparkSession, input: str) -> DataFrame:
    """Read the captures in WARC archives, each with its resolved payload."""
    return warc.resolve_revisits(warc.read_archives(spark, input), with_payloads=True)


def format_preferences(spark: SparkSession, input: str) -> DataFrame:
    """Format chosen and rejected turns as prompts with masked completions."""
    return preferences.format_preference_turns(spark.read.parquet(input))


def filter_quality(
    spark: SparkSession, input: str, threshold: float = 0.5
) -> DataFrame:
    """Train a quality classifier on the documents and drop the low-quality ones."""
    docs = spark.read.parquet(input)
    return quality.drop_low_quality(docs, quality.train_quality_model(docs), threshold)


def dedup_lines(spark: SparkSession, input: str, min_documents: int = 10) -> DataFrame:
    """Remove lines that appear in many documents."""
    return lines.drop_common_lines(spark.read.parquet(input), min_documents)


def dedup_documents(
    spark: SparkSession, input: str, max_distance: int = 2
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(input), max_distance=max_distance
    )


def dedup_passages(spark: SparkSession, input: str, min_words: int = 20) -> DataFrame:
    """Remove passages that occur earlier in the corpus."""
    return substrings.drop_repeated_passages(spark.read.parquet(input), min_words)


def decontaminate(spark: SparkSession, input: str, benchmark: str) -> DataFrame:
    """Drop documents that overlap substantially with a benchmark."""
    return decontamination.drop_contaminated(
        *map(spark.read.parquet, (input, benchmark))
    )


def redact_secrets(spark: SparkSession, input: str) -> DataFrame:
    """Redact credentials and high-entropy tokens."""
    docs = spark.read.parquet(input)
    model = secret_scan.train_secret_model(secret_scan.build_labelled_samples(docs))
    return secret_scan.redact_secrets(secret_scan.find_secrets(docs, model)).drop(
        "secrets"
    )


def tokenize(spark: SparkSession, input: str, ranks: str) -> DataFrame:
    """Add the token ids of each text, using a BPE ranks file."""
    return bpe.encode_texts(
        spark.read.parquet(input), bpe.load_ranks(ranks), ["token_ids"]
    )


def search_vectors(
    spark: SparkSession, input: str, queries: str, k: int = 10
) -> DataFrame:
    """Find the k nearest embeddings to each query."""
    return neighbours.nearest_neighbours(*map(spark.read.parquet, (input, queries)), k)


def search_texts(
    spark: SparkSession, input: str, queries: str, k: int = 10
) -> DataFrame:
    """Find the top k documents for each query by BM25 score."""
    return lexical_search.search_documents(
        *map(spark.read.parquet, (input, queries)), k
    )


def mix_sources(
    spark: SparkSession,
    input: str,
    weights: str,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source's documents according to a table of source weights."""
    docs, target_weights = map(spark.read.parquet, (input, weights))
    rates = mixing.repetition_rates(
        mixing.source_sizes(docs), target_weights, share, max_repeats
    )
    return mixing.mix_sources(docs, rates, seed)


def report_mix(
    spark: SparkSession,
    input: str,
    weights: str,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compare what mix-sources would sample per source with its target, without writing the mix."""
    docs, target_weights = map(spark.read.parquet, (input, weights))
    rates = mixing.repetition_rates(
        mixing.source_sizes(docs), target_weights, share, max_repeats
    )
    return mixing.mix_report(docs, rates, seed)


def whiten_vectors(
    spark: SparkSession, input: str, components: int = whitening.MAX_DIMENSIONS
) -> DataFrame:
    """Add each embedding's projection onto the top principal components, at unit variance."""
    vectors = spark.read.parquet(input)
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, components))


def fit_whitening(
    spark: SparkSession,
    input: str,
    output: str,
    components: int = whitening.MAX_DIMENSIONS,
) -> None:
    """Fit a whitening model on embeddings and save it for apply-whitening."""
    model = whitening.fit_whitening(spark.read.parquet(input), components)
    whitening.save_whitening(spark, model, output)


def apply_whitening(spark: SparkSession, input: str, model: str) -> DataFrame:
    """Add each embedding's whitened coordinates, using a saved whitening model."""
    return whitening.whiten(
        spark.read.parquet(input), whitening.load_whitening(spark, model)
    )


COMMANDS = (
    archive_pages,
    dedup_archives,
    read_archives,
    format_preferences,
    filter_quality,
    dedup_lines,
    dedup_documents,
    dedup_passages,
    decontaminate,
    redact_secrets,
    tokenize,
    search_vectors,
    search_texts,
    mix_sources,
    report_mix,
    whiten_vectors,
    fit_whitening,
    apply_whitening,
)
# Options that hold input paths, which the output must not overwrite.
_INPUT_OPTIONS = ("input", "benchmark", "model", "queries", "ranks", "weights")


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per function, with its parameters as options. All take ``--output``."""
    parser = argparse.ArgumentParser(prog="tallymesh.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "--output", required=True, help="earlier content is moved aside"
        )
        for name, param in inspect.signature(handler).parameters.items():
            if name not in ("spark", "output"):
                spec = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", type=param.annotation, **spec
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and write the DataFrame it returns, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymesh").setLevel(logging.INFO)
    spark = build_session(f"tallymesh {args.function.__name__}")
    _, *param_names = inspect.signature(args.function).parameters
    input_paths = [
        getattr(args, name) for name in param_names if name in _INPUT_OPTIONS
    ]
    validate_disjoint_paths(spark, input_paths, [args.output])
    result = args.function(spark, *(getattr(args, name) for name in param_names))
    if result is not None:
        overwrite_parquet(result, args.output)


if __name__ == "__main__":
    main()
