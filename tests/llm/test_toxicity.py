import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aeroclime.llm import queries, toxicity
from aeroclime.llm.deobfuscation import N_SYMBOLS, Deobfuscator, build_lattice, restore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)

# Synthetic test data: mild insults and their obfuscated variants.
INSULTS = ["nitwit", "buffoon", "imbecile", "useless"]
OBFUSCATED_WORDS = {
    "n1tw1t": "nitwit",
    "N I T W I T": "nitwit",
    "n.i.t.w.i.t": "nitwit",
    "niiiitwiiiit": "nitwit",
    "n!+w!7": "nitwit",
    "buff00n": "buffoon",
    "bufffffoooooon": "buffoon",
    "b-u-f-f-0-0-n": "buffoon",
    "1mb3c1l3": "imbecile",
    "imbeci1e": "imbecile",
    "u$e1e$$": "useless",
    "n - i - t - w - i - t": "nitwit",
    "n  i  t  w  i  t": "nitwit",
    "u/s/e/l/e/s/s": "useless",
    "nniittwwiitt": "nitwit",
    "imbe\u200bci\xadle": "imbecile",
    "buff\u043e\u03bfn": "buffoon",
    "n\u0456tw1t": "nitwit",
    "imbeecile": "imbecile",
    "niitwiit": "nitwit",
    "imb.ecile": "imbecile",
    "use-les_s": "useless",
    "buf foon": "buffoon",
    "im be cile": "imbecile",
    "1mbe ciile": "imbecile",
}


def generate_text_with_word(seed: int, word: str, n_words: int = 80) -> str:
    return f"{generate_text(seed, n_words // 2)} {word} {generate_text(-seed, n_words // 2)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text_with_word(seed, rng.choice(INSULTS) if seed % 4 == 0 else "fine")
        for seed in range(600)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [(0, 1), (4, 0), (5, None), (None, 1), (999, 1)]
    config = toxicity.TrainingConfig(max_examples=500)
    return toxicity.train(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        config,
    )


def test_character_model_probabilities_sum_to_one(model):
    np.testing.assert_allclose(
        np.exp(model.characters).reshape(-1, N_SYMBOLS).sum(axis=1), 1, rtol=1e-4
    )


@pytest.mark.parametrize("span", ["n1tw1t", "b u f f 0 0 n", "1111e$$", "6a1l|3", "x"])
def test_viterbi_matches_exhaustive_search(model, span):
    deobfuscator = Deobfuscator(model.characters)
    best_scores = {}
    for path in itertools.product(*build_lattice(span)):
        text = "".join(candidate for candidate, _ in path)
        path_score = (
            sum(cost for _, cost in path) + deobfuscator.advance(0, f"{text} ")[1]
        )
        best_scores[text] = max(path_score, best_scores.get(text, path_score))
    assert best_scores[deobfuscator.decode(span)] == pytest.approx(
        max(best_scores.values())
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_text = "it costs 100 or 3.50, doesn't it? good! ünïcode 日本語2024年 хорошо καλός and/or buffoon"
    texts = [f"So {obfuscated}, they said." for obfuscated in OBFUSCATED_WORDS]
    actual = collect_by_id(
        restore(documents(spark, [*texts, plain_text, None]), model.characters)
    )
    expected = [f"so {word}, they said." for word in OBFUSCATED_WORDS.values()]
    assert [actual[i].text for i in range(len(actual))] == [*expected, plain_text, ""]


def test_does_not_merge_whole_words_or_adjacent_texts(model):
    texts = ["useless nitwit", "fine.useless-buffoon", "imbe", "cile", "", "- "]
    assert Deobfuscator(model.characters).restore(pa.array(texts)).to_pylist() == texts


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic_texts = [
        generate_text_with_word(1000 + seed, word)
        for seed, word in enumerate([*OBFUSCATED_WORDS, "«Buffoon»"])
    ]
    toxic_texts.append(f"{generate_text(1, 400_000)} n1twit")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text_with_word(seed, "f1ne") for seed in range(2000, 2050)),
        "a " * 20_000,
    ]
    actual = collect_by_id(
        toxicity.score(documents(spark, toxic_texts + clean_texts), model)
    )
    assert [actual[i].predicted for i in range(len(actual))] == [1] * len(
        toxic_texts
    ) + [0] * len(clean_texts)
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    # Synthetic examples: short toxic texts repeat a word that appears only occasionally in longer, clean texts.
    toxic_texts = [
        generate_text_with_word(seed, "rubbish rubbish rubbish", 40)
        for seed in range(30)
    ]
    clean_texts = [
        generate_text_with_word(seed, "rubbish" if seed % 2 else "fine", 1500)
        for seed in range(30, 230)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(230)], "doc_id long, toxic int"
    )
    trained_model = toxicity.train(
        documents(spark, toxic_texts + clean_texts), labels_df
    )
    long_text = " ".join(
        generate_text_with_word(seed, "rubbish", 3000) for seed in range(300, 340)
    )
    actual = collect_by_id(
        toxicity.score(
            documents(
                spark,
                [
                    generate_text_with_word(400, "rubbish rubbish rubbish", 40),
                    long_text,
                ],
            ),
            trained_model,
        )
    )
    assert [actual[0].predicted, actual[1].predicted] == [1, 0]


def test_filter_preserves_non_toxic_rows(spark, model):
    docs_df = documents(
        spark, ["fine", "fine", "you nitwit", None, "fine"], [1, 1, 2, 3, None]
    )
    filtered_df = toxicity.drop_toxic_documents(docs_df, model)
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id != 2
    )


def test_predicts_non_toxic_without_training_data(spark):
    empty_model = toxicity.train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        toxicity.score(documents(spark, ["n1twit"]), empty_model).first().predicted == 0
    )
    assert toxicity.score(documents(spark, []), empty_model).count() == 0


def test_held_out_accuracy_on_sample_data(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    predictions = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]].predicted)
        for row in read_sample_table(sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    )
    assert (
        confusion_matrix[1, 1] > 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
