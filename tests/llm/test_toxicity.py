"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscations are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from starhouse.llm import queries
from starhouse.llm.deobfuscation import Deobfuscator
from starhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    block,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "crétin"]
LABEL_SCHEMA = "doc_id long, toxic int"

OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "i d i o t": "idiot",
    "i.d.1.o.t": "idiot",
    "iiiidiooooooot": "idiot",
    "idiоt": "idiot",
    "$tup1d": "stupid",
    "st*pid": "stupid",
    "stu-pid": "stupid",
    "stuupid": "stupid",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "c r é t i n": "crétin",
    "CRÉÉÉTIN": "crétin",
    "i*d*i*o*t": "idiot",
    "s/t/u/p/1/d": "stupid",
    "s,t,u,p,i,d": "stupid",
    "i  d  i  o  t": "idiot",
    "s - t - u - p - i - d": "stupid",
    "id\u200bi\u00adot": "idiot",
    "ＳＴＵＰ１Ｄ": "stupid",
    "𝐈𝐝𝐢𝐨𝐭": "idiot",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        insults = rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 5 == 0 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(doc_id, 60), *insults, generate_text(-doc_id, 20)]
                ),
            )
        )
        labels.append((doc_id, int(bool(insults))))
    rows += [(None, generate_text(0, 9)), rows[0], (400, None)]
    labels += [(None, 1), (1, None), labels[0], (400, 0), (999, 1)]
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, rows)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def restored(deobfuscator: Deobfuscator, texts: list[str | None]) -> list[str]:
    return deobfuscator.restore(block(texts)).to_arrow().to_pylist()


def test_restores_obfuscated_words(model):
    actual = restored(
        model.restorer, [f"Bako {obfuscated} tine." for obfuscated in OBFUSCATIONS]
    )
    assert actual == [f"bako {plain} tine." for plain in OBFUSCATIONS.values()]


def test_restores_insult_at_any_position_in_letter_spaced_text(model):
    # Synthetic sentences of increasing length, so that in some the insult spans position 64 or 128.
    sentences = [
        f"{generate_text(3, num_words)} worthless bako" for num_words in range(25)
    ]
    actual = restored(model.restorer, [" ".join(sentence) for sentence in sentences])
    assert [text for text in actual if "worthless" not in text.split()] == []


def test_preserves_plain_text_numbers_and_punctuation(model):
    texts = [
        generate_text(1000, 2000),
        "bako! tine!!\n\n2024, $15 - 3.14 | ra",
        "",
        "漢字 🙂",
    ]
    texts += ["**bako** ***tine***", "bako/tine,ra  and   so", " a", "a  b", "*", "!!"]
    assert restored(model.restorer, [*texts, None]) == [*texts, ""]


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text("aidot1$!*/,. -\n\0\u200b\u2028ｉé", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_deobfuscation_is_independent_of_other_texts_in_block(model, texts):
    assert restored(model.restorer, texts) == [
        restored(model.restorer, [text])[0] for text in texts
    ]


def test_viterbi_finds_minimum_cost_path(model):
    def compute_lm_cost(letters: str) -> float:
        padded = f"    {letters} ".encode() if letters else b""
        history = np.array(
            [
                int.from_bytes(padded[pos : pos + 4], "little")
                for pos in range(len(padded) - 4)
            ],
            np.uint64,
        )
        return float(
            model.restorer.surprise(history, np.frombuffer(padded[4:], np.uint8)).sum()
        )

    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 1, 7, 3, 6, 2])
    candidates = np.array(
        [
            rng.choice(list(b"\0abdeinorst"), 3, replace=False)
            for _ in range(offsets[-1])
        ],
        np.uint32,
    )
    costs = rng.uniform(0, 4, candidates.shape).astype(np.float32)
    costs[::2, 2] = np.inf
    decoded = model.restorer.viterbi(candidates, costs, offsets)
    for positions in map(np.arange, offsets, offsets[1:]):
        paths = {
            bytes(candidates[positions, choice].tolist()): costs[
                positions, choice
            ].sum()
            for choice in map(list, product(range(3), repeat=len(positions)))
        }
        total_costs = {
            path: channel_cost + compute_lm_cost(path.decode().replace("\0", ""))
            for path, channel_cost in paths.items()
        }
        assert total_costs[bytes(decoded[positions].tolist())] == pytest.approx(
            min(total_costs.values()), rel=1e-4
        )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    toxic = [
        f"{generate_text(500 + seed, 50)} {obfuscated} {generate_text(seed, 9)}"
        for seed, obfuscated in enumerate(OBFUSCATIONS)
    ]
    toxic += [toxic[0], f"{generate_text(7, 120_000)} stupid 1diot"]
    clean = [
        *EDGE_CASE_TEXTS,
        "a1" * 40_000,
        "a " * 40_000,
        *(generate_text(seed, 80) for seed in range(600, 650)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in toxic + clean])
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert 0.5 < min(scores[: len(toxic)]) <= 1 and 0 <= max(scores[len(toxic) :]) < 0.5

    filtered_docs = model.drop_toxic(docs)
    assert (
        filtered_docs.columns == docs.columns
        and [row.text for row in filtered_docs.collect()] == clean
    )
    assert (
        model.score(documents(spark, ["1D10T"]), with_restored=True).first().restored
        == "idiot"
    )


def test_detects_co_occurring_insults_without_dominant_term(spark):
    insults = {0: "idiot", 5: "idiot stupid worthless"}
    docs = documents(
        spark,
        [
            f"{generate_text(doc_id, 60)} {insults.get(doc_id % 10, '')}"
            for doc_id in range(300)
        ],
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    toxic, clean = model.score(
        documents(
            spark,
            [f"{generate_text(300, 60)} stupid worthless", generate_text(300, 60)],
        )
    ).collect()
    assert toxic.score > 0.5 > clean.score


def test_learns_rarer_insult_alongside_many_stronger_predictors(spark):
    # 81 synthetic insults that appear in every toxic document, plus one rarer insult.
    common_insults = " ".join(map("u".join, product("cfghjvwxz", repeat=2)))
    insults = {0: common_insults, 5: f"{common_insults} idiot"}
    docs = documents(
        spark,
        [
            f"{generate_text(doc_id, 60)} {insults.get(doc_id % 10, '')}"
            for doc_id in range(300)
        ],
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    clean, *toxic = model.score(
        documents(spark, ["", "idiot", *common_insults.split()])
    ).collect()
    assert min(row.score for row in toxic) > clean.score


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, ["1diot"])).first().score < 0.5
    assert model.score(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir)
    held_out = scores.filter("held_out").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = dict(
        held_out.groupBy("toxic").agg(avg(expr("int(predicted = toxic)"))).collect()
    )
    assert recalls[0] >= 0.98 and recalls[1] >= 0.85
    assert scores.count() == queries.read_table(spark, medium_dir, "documents").count()
