import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows, table
from wattscreen.errors import DataCheckError
from wattscreen.llm.byte_network import ByteNetwork, split_into_windows
from wattscreen.llm.language import (
    MAX_LANGUAGES,
    UNDETERMINED_LANGUAGE,
    train_identifier,
)

# Two of the synthetic languages have identical letter frequencies, so only the order of bytes distinguishes them.
SYLLABLES = {
    "open": "ka lo mi nu pe",
    "mixed": "ko li mu ne pa",
    "greek": "κα λο μι νυ πε",
}


def generate_language_text(language: str, seed: int, words: int = 60) -> str:
    return generate_text(seed, words, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["open"] * 60 + ["mixed"] * 20 + ["greek"] * 2
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (None, generate_language_text("open", 99), "open"),
        (100, None, "ghost"),
        (101, "12", "digits"),
        (102, "text", None),
    ]
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled, sample_windows=1500, steps=300)


def test_gradients_match_finite_differences():
    windows = split_into_windows(
        [
            generate_language_text(language, 1, 20).encode()[:64]
            for language in SYLLABLES
        ]
    )[0]
    labels = np.arange(3)
    # Add noise to every weight to avoid pooling ties between distinct patches, where the gradient is undefined.
    sample_normal = np.random.default_rng(0).normal
    network = ByteNetwork(
        *(
            sample_normal(layer, 0.1)
            for layer in ByteNetwork.train(windows, labels, 2, steps=1, seed=1)
        )
    )

    def compute_loss(layer: int, delta: np.ndarray) -> float:
        perturbed = ByteNetwork(
            *network[:layer], network[layer] + delta, *network[layer + 1 :]
        )
        return -np.log(perturbed.probabilities(windows)[labels, labels]).mean()

    for layer, gradient in enumerate(network.gradients(windows, labels)):
        delta = np.random.default_rng(layer).normal(0, 1e-7, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(layer, delta) - compute_loss(layer, -delta)) / 2, rel=1e-4
        )


def test_identifies_language_of_unseen_texts(spark, identifier):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_language_text(language, 1000 + index, words=4 + index)
        for index, language in enumerate(languages)
    ]
    rows = collect_sorted_by_id(
        identifier.identify(
            make_documents(spark, [*texts, generate_language_text("mixed", 5).upper()])
        )
    )
    assert identifier.languages == ("greek", "mixed", "open")
    assert [row.lang_pred for row in rows] == [*languages, "mixed"]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{generate_language_text('open', 1, 20_000)} {generate_language_text('mixed', 2, 60_000)}"
    [row] = identifier.identify(make_documents(spark, [text])).collect()
    assert (row.lang_pred, row.score) == ("mixed", pytest.approx(0.75, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_sorted_by_id(
        identifier.identify(make_documents(spark, ["12 + 3 😀", *EDGE_CASE_TEXTS]))
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [
        (UNDETERMINED_LANGUAGE, 0.0)
    ] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[4:])


def test_training_does_not_depend_on_partitioning(labelled):
    single_partition_model, multi_partition_model = (
        train_identifier(
            labelled.repartition(num_partitions), sample_windows=200, steps=5
        )
        for num_partitions in (1, 5)
    )
    assert all(
        map(
            np.array_equal,
            single_partition_model.network,
            multi_partition_model.network,
        )
    )


def test_handles_edge_case_inputs_and_rejects_too_many_languages(
    spark, labelled, identifier
):
    docs = make_documents_with_ids(
        spark,
        [
            (None, generate_language_text("greek", 1)),
            *[(1, generate_language_text("open", 1))] * 2,
        ],
    )
    assert collect_sorted_rows(identifier.identify(docs), "doc_id", "lang_pred") == [
        (None, "greek"),
        (1, "open"),
        (1, "open"),
    ]
    assert identifier.identify(make_documents(spark, [])).count() == 0
    assert (
        collect_sorted_rows(
            train_identifier(labelled.limit(0)).identify(docs), "lang_pred"
        )
        == [(UNDETERMINED_LANGUAGE,)] * 3
    )
    with pytest.raises(DataCheckError, match="more than"):
        train_identifier(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "id doc_id", "'a' text", "string(id) lang"
            )
        )
