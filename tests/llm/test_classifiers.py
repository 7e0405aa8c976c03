"""Held-out accuracy of the trained scores on the small tables, and their behaviour on odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agripanel.llm import quality, toxicity


@pytest.mark.parametrize(("job", "label", "least"), [(quality.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    scored = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in scored]) >= least
    assert all(0 <= r.score <= 1 for r in scored)


def test_nonsense_scores_below_its_original(spark, data_root):
    # Deliberately corrupted texts: random letters, and words in random order.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    score = quality.quality_scorer(spark, quality.learn_quality(docs, labels))
    good = docs.join(labels.where("quality = 1"), "doc_id").where(quality.held_out(docs.doc_id) & (F.length("text") > 200)).select("text")
    texts, draw = [r.text for r in good.collect()], random.Random(1)
    mixed = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") if "a" <= c <= "z" else c for c in text) for text in texts]
    shuffled = [" ".join(draw.sample(words, len(words))) for words in map(str.split, texts)]
    rows = spark.createDataFrame(list(zip(texts, mixed, shuffled, strict=True)), "text string, mixed string, shuffled string")
    found = np.array([tuple(r) for r in rows.select(score("text"), score("mixed"), score("shuffled")).collect()])
    assert len(found) and (found[:, 1:] < found[:, :1]).mean(axis=0).min() >= 0.9


def test_long_texts_are_encoded_part_by_part(monkeypatch):
    text = pa.array(["A long text, word by word. " * 1000], pa.large_string())
    whole, passages = quality.encode_passages(text)
    monkeypatch.setattr(quality, "SLICE", 4 * quality.PASSAGE_BYTES)
    parts, again = quality.encode_passages(text)
    assert passages.tolist() == again.tolist() == [27]
    assert np.allclose(whole, parts, atol=0.01)  # only neighbours across parts are missing


def test_passages_do_not_depend_on_neighbouring_texts():
    texts = ["ab", "", "A1!", "some longer text, 12 words", "x", "z" * 3000]
    together = quality.encode_passages(pa.array(texts, pa.large_string()))[0]
    alone = [quality.encode_passages(pa.array([text], pa.large_string()))[0] for text in texts]
    assert np.array_equal(together, np.concatenate(alone))
    assert alone[0].any() and not alone[1].any()


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = quality.quality_scorer(spark, quality.learn_quality(docs, labels))
    bad = toxicity.toxicity_scorer(spark, toxicity.learn_toxicity(docs, labels))
    assert [tuple(r) for r in docs.select(good("text"), bad("text")).collect()] == [(1.0, 0.0)] * 3


def test_disguised_words_are_restored(spark):
    # Made-up corpus in which two words are common.
    docs = spark.createDataFrame([("a silly goose met another silly goose",)] * 50, "text string")
    restorer = toxicity.Restorer(toxicity.learn_letters(docs))
    assert restorer.restore("S1lly g-o-o-s-e, sssilly g00se") == "silly goose, silly goose"
    assert toxicity.disguised_texts(pa.array(["s1lly", "plain text", "g o o s e", ""], pa.large_string())).tolist() == [True, False, True, False]


def test_all_forms_of_disguise_reach_the_scorer(spark):
    # Made-up labelled texts; the insults in them are what the test looks for.
    insults = ["idiot", "stupid", "ass", "idiöt", "coño"]
    rows = [(i, f"you are a {insults[i // 2 % 5] if i % 2 else 'kind'} and good friend of the house", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_scorer(spark, toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    disguised = ["idiöööt", "IDIÖöÖT", "coñññño", "1 d 1 0 t", "s t u p 1 d", "a$$", "a55", "a s t u p i d", "s t u p i d !", "stupid!"]
    clean = ["kind!", "1 2 3 4 5", "a g o o d friend", "house 55", "$$$"]
    texts = spark.createDataFrame([(f"you are {word}", word in disguised) for word in disguised + clean], "text string, toxic boolean")
    found = {r.text: (r.score >= 0.5, r.toxic) for r in texts.select("text", "toxic", score("text").alias("score")).collect()}
    assert {text for text, (seen, toxic) in found.items() if seen != toxic} == set()
    assert toxicity.disguised_texts(pa.array(["x", "a s s", "“д у р”", "plain"], pa.large_string())).tolist() == [False, True, True, False]


def test_a_word_is_no_clue_to_longer_words():
    assert toxicity.clues_of({b"clown"}) & toxicity.clues_of({b"clownfish"}) == {b"clow*"}
    assert not toxicity.clues_of({b"scum"}) & toxicity.clues_of({b"scumble"})
