"""Test the label model on simulated votes, and the quality classifier on held-out labels."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymesh.llm import quality, segments
from tallymesh.llm.label_model import fit_label_model
from tallymesh.llm.labellers import LABELLING_FUNCTIONS, compute_votes, word_traits
from tallymesh.llm.quality import drop_low_quality, score_quality, train_quality_model
from tallymesh.llm.queries import load_corpus_table
from tallymesh.llm.segments import Segments, character_kind
from tallymesh.llm.texts import Texts, Words, mix64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
)
from tests.support.rows import assert_same_rows
from tests.support.sessions import data_dir

# All of these texts are synthetic.
PROSE = [
    "根据最新的报告，今年本市的用电量比去年增长了5%，其中居民用电增长最快。",
    "今年经济增长了5%，高于预期。",
    "新しい列車は最高時速320km/hで走り、東京から青森までを約三時間で結ぶ。",
    "この道の制限速度は40km/hです。",
    "เรือข้ามฟากออกตอนรุ่งสาง และเรามองดูท่าเรือค่อยๆ เล็กลงจนเหลือเพียงแสงไฟ "
    "วันนั้นอากาศเย็นและมีหมอกบางปกคลุมแม่น้ำ ผู้โดยสารส่วนใหญ่เป็นชาวบ้านที่นำผักไปขาย "
    "เด็กคนหนึ่งถามแม่ว่าอีกนานไหมกว่าจะถึงฝั่ง แม่ยิ้มแล้วชี้ให้ดูหลังคาวัดที่อยู่ไกลออกไป",
    "नाव भोर में निकली और हम देर तक बंदरगाह को छोटा होते देखते रहे।",
    "배는 새벽에 떠났고, 우리는 항구가 작아지는 것을 오래 바라보았다.",
]
JUNK = [
    "\N{REPLACEMENT CHARACTER} " * 300,
    " ".join(chr(0x1F400 + n * 7 % 200) for n in range(300)),
    "★■→ " * 300,
    "x" * 50_000,
    "立即点击购买最低价格" * 500,
    "点击这里领取大奖！ " * 500,
    "КУПИ СЕЙЧАС!!! СКИДКА!!! " * 50,
    base64.b64encode(random.Random(8).randbytes(9000)).decode(),
]
TEXT_FRAGMENTS = [
    *"aB7.,%é語。！«★ \n\u3000",
    "word ",
    "ДА ",
    "ab ",
    "ที่",
    "x" * 79,
    "the same phrase " * 50,
]


def reference_segments(text):
    """Yield ``(segment, is_fragment)`` pairs by scanning the text one character at a time."""
    runs, prev_kind, n_unspaced = [], 0, 0
    for character in text:
        kind = character_kind(character)
        if kind == segments.UNSPACED:
            starts_run = n_unspaced % 2 == 0
            n_unspaced = n_unspaced + 1
        else:
            starts_run = not prev_kind or (n_unspaced and not kind & segments.MARK)
            n_unspaced = 0
        if kind:
            runs.append(character if starts_run else runs.pop() + character)
        prev_kind = kind
    for run in runs:
        step = 8 if len(run) > 80 else 80
        yield from (
            (run[start : start + step], step == 8) for start in range(0, len(run), step)
        )


def reference_features(text):
    text_segments = list(reference_segments(text))
    offset = 0
    words = [word for word, _ in text_segments]
    for i, (word, is_fragment) in enumerate(text_segments):
        kinds, offset = list(map(character_kind, word)), text.index(word, offset) + len(
            word
        )
        ends_in_marks = len(word) > 1 and all(
            kind & segments.MARK for kind in kinds[-2:]
        )
        is_plain = not is_fragment and all(kind & segments.LETTER for kind in kinds)
        is_nonfinal_unspaced = kinds[-1] == segments.UNSPACED and i + 1 < len(words)
        lookback = range(i - i % 256, i)
        yield {
            "has_symbol": segments.SYMBOL in kinds,
            "has_no_letter": not any(kind & segments.LETTER for kind in kinds),
            "ends_in_marks": ends_in_marks,
            "is_shouted": segments.UPPER in kinds
            and segments.LOWER not in kinds
            and len(word) > 2,
            "repeats_last_word": word in words[:i][-1:],
            "repeats_recent_word": word in words[:i][-3:],
            "repeats_phrase": any(
                words[j : j + 3] == words[i : i + 3] for j in lookback
            ),
            "repeats_characters": any(words[j][-3:] == word[-3:] for j in lookback),
            "is_plain": is_plain,
            "is_short_and_plain": is_plain and len(word) <= 3,
            "ends_sentence": (kinds[-1] == segments.FULL_STOP and not ends_in_marks)
            or (is_nonfinal_unspaced and not character_kind(text[offset])),
            "is_fragment": is_fragment,
        }


def reference_votes(features):
    for feature, good_threshold, junk_threshold, min_words in LABELLING_FUNCTIONS:
        fraction = sum(flags[feature] for flags in features) / max(len(features), 1)
        sign = np.sign(junk_threshold - good_threshold)
        vote = int(sign * fraction <= sign * good_threshold) - int(
            sign * fraction >= sign * junk_threshold
        )
        yield vote if len(features) >= min_words else 0


def reference_score(text, model):
    def get_weight(family, value):
        if isinstance(value, str):
            return model.weights[
                quality._feature_bucket(
                    family, Words(Texts.of(pa.array([value]))).hashes
                )
            ]
        return model.weights[
            quality._feature_bucket(family, mix64(np.array([value % 2**64], np.uint64)))
        ]

    features = list(reference_features(text))
    total = 0
    prev_bitmask = 0
    for (word, _), flags in zip(reference_segments(text), features):
        bitmask = int("1" + "".join(str(int(is_set)) for is_set in flags.values()), 2)
        total += sum(
            get_weight(0, feature_id)
            for feature_id, is_set in enumerate(flags.values(), 1)
            if is_set
        )
        total += get_weight(1, bitmask) + get_weight(2, prev_bitmask << 32 | bitmask)
        total = total + get_weight(3, word) + get_weight(4, word[-3:])
        prev_bitmask = bitmask
    junk_vote_weight = sum(
        get_weight(0, ~n)
        for n, vote in enumerate(reference_votes(features))
        if vote < 0
    )
    log_odds = (
        quality._intercept(model.labels) + junk_vote_weight + total / len(features)
    )
    return 1 / (1 + math.exp(-log_odds.item()))


@pytest.fixture(scope="module")
def corpus(spark):
    docs, labels = (
        load_corpus_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    return docs.join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id", "left"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(corpus.filter("label IS NULL"))


def keep_rate_by_label(docs, model):
    keep_rate = F.avg(F.col("is_good").cast("int"))
    return dict(score_quality(docs, model).groupBy("label").agg(keep_rate).collect())


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(8)
    good_accuracy = np.array([0.99, 0.95, 0.9, 0.8, 0.97])
    junk_accuracy = np.array([0.6, 0.9, 0.8, 0.7, 0.5])
    labels = np.where(rng.random((200_000, 1)) < 0.75, 1, -1)
    is_correct = rng.random((len(labels), 5)) < np.where(
        labels == 1, good_accuracy, junk_accuracy
    )
    votes = np.where(is_correct, labels, -labels) * (rng.random(is_correct.shape) < 0.8)
    fitted = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.good_share == pytest.approx(0.75, abs=0.01)
    assert fitted.accuracy_on_good == pytest.approx(good_accuracy, abs=0.01)
    assert fitted.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)


def test_predictions_match_held_out_labels(corpus, model):
    keep_rates = keep_rate_by_label(corpus.filter("label IS NOT NULL"), model)
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.03


def test_keeps_nearly_all_documents_in_clean_corpus(corpus):
    clean_df = corpus.filter("label = 1")
    assert keep_rate_by_label(clean_df, train_quality_model(clean_df))[1] >= 0.995


def test_long_text_is_scored_without_truncation(spark, corpus, model):
    good_text = "\n".join(
        row.text for row in corpus.filter("label = 1 AND doc_id < 1000").collect()
    )
    rows = [(1, good_text), (2, good_text[:20_000] + " BUY!! NOW!!" * 50_000)]
    assert collect_and_check_passthrough(
        drop_low_quality(create_documents_df(spark, rows), model), "doc_id"
    ) == [(1,)]


def test_keeps_prose_with_out_of_vocabulary_words(spark, model):
    # These texts are synthetic.
    texts = [
        "The ferry left at dawn, and we watched the harbour shrink until only its lamp was left.",
        "Паром ушёл на рассвете, и мы долго смотрели, как исчезает гавань.",
        "渡し船は夜明けに出た。",
    ]
    assert drop_low_quality(
        create_documents_df(spark, enumerate(texts)), model
    ).count() == len(texts)


def test_separates_prose_from_junk_across_scripts(spark, model):
    filtered_df = drop_low_quality(
        create_documents_df(spark, enumerate(PROSE + JUNK)), model
    )
    assert_same_rows(
        collect_and_check_passthrough(filtered_df, "doc_id", "text"), enumerate(PROSE)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segments_features_and_votes_match_reference(texts):
    words = Segments(Texts.of(pa.array(texts)))
    actual_segments = [
        words.texts.raw[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual_segments == [
        word for text in texts for word, _ in reference_segments(text)
    ]
    features = [list(reference_features(text)) for text in texts]
    assert pa.table(word_traits(words)).to_pylist() == sum(features, [])
    assert compute_votes(words).tolist() == [
        list(reference_votes(doc_features)) for doc_features in features
    ]


def test_scores_match_per_word_reference(spark, model):
    texts = [
        *PROSE,
        *(junk[:400] for junk in JUNK),
        f"{PROSE[0]} {JUNK[2][:20]}",
        "a=b c",
    ]
    scored = score_quality(create_documents_df(spark, enumerate(texts)), model).select(
        "text", "quality"
    )
    assert_same_rows(scored, [(text, reference_score(text, model)) for text in texts])


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, training):
    fitted = train_quality_model(create_documents_df(spark, training))
    scored = score_quality(create_documents_df(spark, EDGE_CASE_ROWS), fitted)
    rows = collect_and_check_passthrough(scored, "doc_id", "text", "quality")
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert all(
        0 < score <= 1 if (text or "").strip() else score == 0
        for _, text, score in rows
    )
