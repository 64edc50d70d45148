"""Tests for decoding against exhaustive search and for scoring held-out texts. Insults and obfuscations are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from foilwake.llm import queries
from foilwake.llm.character_model import (
    COST_PER_NAT,
    NUM_SYMBOLS,
    encode_contexts,
    iter_text_chunks,
)
from foilwake.llm.deobfuscation import Deobfuscator, build_lattice
from foilwake.llm.toxicity import ToxicityModel, TrainingConfig, drop_toxic
from tests.builders import evaluate_expression, collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    is_held_out,
    read_rows,
    make_corpus_df,
    write_corpus,
)

INSULTS = ("idiot", "stupid", "worthless", "loser", "fool")
NEUTRAL_WORDS = "a i you are is the good boat will sail in all weather with less wind and looser sheets look été".split()


def generate_sentence(rng, *extra_words):
    words = [*rng.choices(NEUTRAL_WORDS, k=25), *extra_words]
    return " ".join(rng.sample(words, len(words))) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [generate_sentence(rng, insult) for insult in INSULTS * 20] + [
        generate_sentence(rng) for _ in range(300)
    ]
    labels_df = make_corpus_df(
        spark,
        "labels",
        ((doc_id, None, int(doc_id < 100)) for doc_id in range(len(texts))),
    )
    return ToxicityModel.train(
        make_documents_df(spark, texts),
        labels_df,
        TrainingConfig(examples_per_class=150),
    )


@pytest.fixture(scope="module")
def decoder(model):
    return Deobfuscator(model.character_costs.value)


def test_character_probabilities_sum_to_one_per_context(model):
    costs = np.frombuffer(model.character_costs.value, np.uint8).reshape(
        -1, NUM_SYMBOLS
    )
    probabilities = np.exp(-(costs[1::97] / COST_PER_NAT))
    assert np.allclose(probabilities.sum(axis=1), 1, atol=0.07)


@pytest.mark.parametrize("unit", ["a line\n", "ha ", "x"])
def test_splits_long_texts_into_bounded_chunks_at_word_boundaries(unit):
    chunks = list(iter_text_chunks(unit * 600_000))
    assert "".join(chunks) == unit * 600_000
    assert all(len(chunk) <= 2**18 and len(chunk) % len(unit) == 0 for chunk in chunks)


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("you 1D10T", "you idiot"),
        ("$tup!d l053r!", "stupid loser!"),
        ("w0rth1e$$", "worthless"),
        ("you are a f o o l", "you are a fool"),
        ("i.d.i.o.t. the l-o-s-e-r", "idiot. the loser"),
        ("s  t  u  p  1  d", "stupid"),
        ("stu pid id_iot", "stupid idiot"),
        ("st*pid id\u200biot", "stupid idiot"),
        ("foooooool stuuupid worthlessss", "fool stupid worthless"),
        ("iiddiioott stuppid", "idiot stupid"),
        ("f00000l", "fool"),
    ],
)
def test_restores_obfuscated_text(decoder, disguised, plain):
    assert decoder.restore([disguised]) == [plain]


def test_restore_matches_full_line_decoding_for_mixed_spacing_and_leetspeak(decoder):
    # Synthetic data: each insult with every combination of leetspeak substitutions, split at every position.
    substitutions = dict(zip("oiest", "013$7"))
    words = [
        "".join(word)
        for insult in INSULTS
        for word in product(*(char + substitutions.get(char, "") for char in insult))
    ]
    lines = [
        f"you {word[:split_index]}{separator}{word[split_index:]} boat"
        for word in words
        for split_index in range(1, len(word))
        for separator in (" ", "  ", " - ")
    ]
    assert [
        line
        for line, restored in zip(lines, decoder.restore(lines))
        if restored != decoder.decode(line)
    ] == []
    assert decoder.restore(["stup 1d", "id 1ot", "l0 ser"]) == [
        "stupid",
        "idiot",
        "loser",
    ]


def test_plain_text_is_only_lower_cased(decoder):
    texts = [
        "",
        "Look: 15 looser sheets, all good!!",
        "ÉTÉ (a boat) $100 | 1 2 3\n\ni\na",
        "風 🙂\0",
        "\n",
        "Will I?",
    ]
    assert decoder.restore(texts) == [text.lower() for text in texts]


@pytest.mark.parametrize(
    "stretch", ["1d10t", "a11", "l.0.0.k", "w!11$", "g00dd", "i a 1", "b*@t"]
)
def test_decoder_finds_minimum_cost_path(model, decoder, stretch):
    cost_table = np.frombuffer(model.character_costs.value, np.uint8)
    min_cost_by_text = {}
    for path in product(*build_lattice(stretch)):
        symbols = np.frombuffer(
            b"".join(candidate.symbols for candidate in path), np.uint8
        )
        cost = int(
            cost_table[encode_contexts(symbols) * NUM_SYMBOLS + symbols].sum()
        ) + sum(candidate.cost for candidate in path)
        text = "".join(candidate.text for candidate in path)
        min_cost_by_text[text] = min(cost, min_cost_by_text.get(text, cost))
    assert min_cost_by_text[decoder.decode(stretch)] == min(min_cost_by_text.values())


def test_drops_obfuscated_insults_after_training_on_plain_text(spark, model):
    rng = Random(2)
    long_text = " ".join(generate_sentence(rng) for _ in range(4_000))
    clean_texts = [
        None,
        "",
        long_text,
        "Looser sheets!",
        *(generate_sentence(rng) for _ in range(20)),
    ]
    toxic_texts = [
        f"{long_text} 1d10t",
        *(
            generate_sentence(rng, insult)
            for insult in ("f o o l", "l0$er", "stuuuupid", "IDIOTS")
        ),
    ]
    documents_df = make_documents_df(spark, clean_texts + toxic_texts)

    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == list(enumerate(clean_texts))
    assert evaluate_expression(spark, model.restore("text"), ["You l0$er", None]) == [
        "you loser",
        "",
    ]


def test_every_row_gets_a_score(spark, any_corpus):
    actual = collect_sorted_tuples(queries.toxicity_scores(spark, any_corpus))
    ids = [doc_id for doc_id, _ in read_rows(any_corpus, "documents")]
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id in ids
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in actual
    )


def test_classifies_held_out_documents_accurately(spark, larger):
    true_labels = {doc_id: toxic for doc_id, _, toxic in read_rows(larger, "labels")}
    predictions = collect_sorted_tuples(
        queries.toxicity_scores(spark, larger).filter("held_out"), "doc_id", "predicted"
    )
    clean_preds, toxic_preds = (
        [
            predicted
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9 and np.mean(clean_preds) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (doc_id, "you fool" if is_held_out(doc_id) else "good boat")
        for doc_id in range(60)
    ]
    documents = [(doc_id, f"{text} {doc_id}") for doc_id, text in documents]
    labels = [(doc_id, None, int(is_held_out(doc_id))) for doc_id, _ in documents]
    scores_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert set(collect_sorted_tuples(scores_df, "predicted")) == {(0,)}
