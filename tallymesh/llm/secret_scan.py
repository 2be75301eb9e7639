"""Detect credentials in text using regex rules and a token randomness score.

Two first-order character Markov models are trained on labelled samples, one on random strings and
one on ordinary identifiers. A token is flagged if it is far more likely under the first model.
Training and scanning use only built-in Spark functions, and scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.llm.frames import (
    bounded_sample,
    document_key,
    let,
    cumulative_sums,
    text_or_empty,
)
from tallymesh.plans.scratch import materialize

SECRET_KINDS = ("assign", "access", "hex", "random")
# Valid token characters. Markov state 0 is the token boundary, and state i is ALPHABET[i - 1].
ALPHABET = string.ascii_letters + string.digits + "+/_-"

_N_STATES = len(ALPHABET) + 1
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
)
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + "([A-Za-z0-9+/_.=-]+)"
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_MIN_ASSIGNED_LENGTH = 8
_SMOOTHING = 0.5


def find_secrets(
    docs: DataFrame,
    model: Sequence[float],
    min_length: int = 16,
    min_log_ratio: float = 15.0,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end`` structs, sorted by start and then by kind.

    Offsets are in code points. The kinds are:

    - ``assign``: a full assignment of eight or more characters to a name such as ``password``.
    - ``access``: ``AKIA`` followed by uppercase letters or digits, at least 16 characters in total.
    - ``hex``: 32 or more lowercase hexadecimal digits.
    - ``random``: a token of at least ``min_length`` characters that contains a letter and has a
      :func:`log_likelihood_ratio` of at least ``min_log_ratio``.

    Spans of the same kind never overlap; spans of different kinds may. The array is empty for null
    or empty text. Rows are scanned independently, in O(n log n) for a text with n matches.
    """

    def is_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (
            log_likelihood_ratio(match, model) >= min_log_ratio
        )

    find_spans = partial(_find_matches, text_or_empty())
    spans = F.concat(
        find_spans("assign", _ASSIGNMENT_PATTERN, is_long_value),
        find_spans("access", _ACCESS_KEY_PATTERN),
        find_spans("hex", _HEX_PATTERN),
        find_spans(
            "random",
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}",
            is_random,
        ),
    )
    sorted_secrets = F.transform(F.sort_array(spans), lambda span: span["secret"])
    return docs.withColumn("secrets", sorted_secrets)


def redact_secrets(scanned_docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each range of ``text`` covered by ``secrets`` with ``mask``. Null text stays null."""
    spans = F.col("secrets")

    def redact(characters: Column) -> Column:
        # With starts and ends sorted separately, a gap exists where a start exceeds the prior end.
        starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])).cast(
            "array<int>"
        )
        ends = F.concat(spans["start"], F.array(F.size(characters))).cast("array<int>")
        gaps = F.filter(
            F.arrays_zip(starts.alias("start"), ends.alias("end")),
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans)),
        )
        gap_chars = F.transform(
            gaps, lambda gap: F.slice(characters, gap.start + 1, gap.end - gap.start)
        )
        return F.array_join(
            F.transform(gap_chars, lambda chars: F.array_join(chars, "")), mask
        )

    redacted = F.when(F.size(spans) > 0, let(F.split("text", ""), redact)).otherwise(
        F.col("text")
    )
    return scanned_docs.withColumn("text", redacted)


def log_likelihood_ratio(token: Column, model: Sequence[float]) -> Column:
    """Return the log-likelihood ratio of a token being a random string versus an identifier."""
    log_ratios = F.split(F.lit(",".join(f"{ratio:.2f}" for ratio in model)), ",").cast(
        "array<double>"
    )
    return F.aggregate(
        _transition_ids(token),
        F.lit(0.0),
        lambda acc, transition: acc + log_ratios[transition],
    )


def train_secret_model(samples: DataFrame) -> list[float]:
    """Estimate each transition's log-likelihood ratio from ``token, is_random`` rows.

    Rows with a null in either column are skipped, and duplicate rows are all counted. If either
    class has no samples, every ratio is 0, so only the regex rules detect anything.
    """
    transitions = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", F.explode_outer(_transition_ids(F.col("token"))).alias("step")
    )
    # Safe to collect: there are at most two rows per pair of states.
    counts = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    if not all(counts):
        return [0.0] * _N_STATES**2
    return [
        random - ordinary
        for ordinary, random in zip(*map(_transition_log_probs, counts))
    ]


def build_labelled_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Build samples for :func:`train_secret_model` from at most ``max_documents`` documents.

    Negative samples are the distinct words outside any regex rule match, plus adjacent words
    joined in common identifier styles. Positive samples are digests of the same words, encoded in
    alphabets commonly used for keys.
    """
    sample = bounded_sample(
        docs.select("doc_id", "text"), max_documents, document_key()
    )
    sample = sample.repartition(
        settings.shuffle_partitions(docs.sparkSession), document_key()
    )
    clean_text = F.regexp_replace(
        text_or_empty(),
        f"{_HEX_PATTERN}|{_ACCESS_KEY_PATTERN}|{_ASSIGNMENT_PATTERN}",
        " ",
    )
    words = F.regexp_extract_all(clean_text, F.lit(f"{_TOKEN_CHAR_PATTERN}+"), 0)
    bigrams = let(
        words,
        lambda tokens: F.transform(
            tokens, lambda word, i: F.array(word, F.get(tokens, i + 1))
        ),
    )
    pairs = materialize(
        sample.select(F.explode_outer(bigrams).alias("pair"))
        .groupBy(F.col("pair")[0].alias("word"))
        .agg(F.min_by(F.col("pair")[1], F.xxhash64("pair")).alias("next"))
    )
    word, next_word = F.col("word"), F.col("next")
    digest = F.sha2(word, 256)
    base64 = F.base64(F.unhex(digest))
    identifier = _choose_by_hash(
        word,
        F.concat_ws("_", F.lower(word), F.lower(next_word)),
        F.concat_ws("_", F.upper(word), F.upper(next_word)),
        F.concat_ws("", F.lower(word), F.initcap(next_word)),
        F.concat_ws("", F.initcap(word), F.initcap(next_word)),
        F.concat_ws("-", word, next_word, F.pmod(F.hash(word), 100)),
        F.concat_ws("", F.lit("-----"), word, F.lit("__"), next_word, F.lit("_000")),
        F.concat_ws("/", word, F.pmod(F.hash(word), 10_000), next_word),
        F.concat_ws("", word, F.pmod(F.hash(word), 100), F.lit("_"), next_word),
    )
    random_token = _choose_by_hash(
        word,
        F.left(digest, F.lit(24)),
        F.left(base64, F.lit(40)),
        F.left(F.translate(base64, "+/", "-_"), F.lit(32)),
        F.left(F.upper(F.translate(base64, "+/=", "")), F.lit(20)),
        F.lower(F.conv(F.left(digest, F.lit(16)), 16, 36)),
    )
    rows = F.stack(
        F.lit(3),
        word,
        F.lit(False),
        identifier,
        F.lit(False),
        random_token,
        F.lit(True),
    )
    return pairs.filter(word.isNotNull()).select(rows.alias("token", "is_random"))


def _choose_by_hash(seed: Column, *choices: Column) -> Column:
    return F.elt((F.pmod(F.xxhash64(seed), len(choices)) + 1).cast("int"), *choices)


def _transition_log_probs(counts: Counter) -> list[float]:
    """Return the smoothed log probability of each transition, conditioned on its source state."""
    log_probs = []
    for state in range(_N_STATES):
        row = [
            counts[state * _N_STATES + next_state] + _SMOOTHING
            for next_state in range(_N_STATES)
        ]
        log_probs += [math.log(count / sum(row)) for count in row]
    return log_probs


def _transition_ids(token: Column) -> Column:
    """Return the id of each state transition in a token, including both boundary transitions."""
    characters = F.split(F.concat(token, F.lit(" ")), "")
    return let(
        F.transform(characters, lambda character: F.instr(F.lit(ALPHABET), character)),
        lambda states: F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        ),
    )


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the leftmost non-overlapping matches that pass ``accept``, prefixed with sort keys.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        secret = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")
        )
        keyed_span = F.struct(
            start.alias("start"),
            F.lit(SECRET_KINDS.index(kind)),
            secret.alias("secret"),
        )
        return F.when(match["accepted"], keyed_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(gaps, matches["length"], lambda gap, n: F.length(gap) + n)
        )
        spans = F.array_compact(F.zip_with(matches, ends, build_span))
        return F.when(F.array_contains(matches["accepted"], True), spans).otherwise(
            F.array()
        )

    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda match: F.struct(
            F.length(match).alias("length"), accept(match).alias("accepted")
        ),
    )
    return let(candidates, locate_matches)
