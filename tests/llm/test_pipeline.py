"""The corpus pipeline keeps one copy of what repeats, and packs every token that it keeps."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import packing, quality_classifier, substring_dedup
from tests.llm.test_operators import prose, vocabulary


def test_one_copy_of_each_passage_is_packed(spark, workdir, monkeypatch):
    passages = [prose(100 + i, 60) for i in range(3)]
    texts = [f"{prose(i, 400)} {passages[i % 3]} {prose(50 + i, 400)}" for i in range(12)] + [passages[0], None, "", "?!", "Съешь ещё этих мягких французских булок"]
    rows = [(i, text, None if i == 16 else "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    kept = {}
    pack = corpus_pipeline.STAGES[-1]

    def watched(spark, docs, folder):
        kept.update({row.doc_id: row.text for row in docs.collect()})
        return pack[1](spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], (pack[0], watched)])
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert set(kept) == set(range(12))  # the lone passage, texts without letters and of an unknown language are gone
    everything = "\n".join(" ".join(text.split()) for text in kept.values())
    assert all(everything.count(passage) == 1 for passage in passages)
    assert all(prose(i, 400) in everything and prose(50 + i, 400) in everything for i in range(12))
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    assert sum(row.length for row in packed) == sum(len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for text in kept.values())


def test_patterned_words_are_told_apart(documents):
    pattern = "a"
    while len(pattern) < 1024:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    rest = prose(1, 34)
    other = pattern.translate(str.maketrans("ab", "ba"))
    got = substring_dedup.remove_repeats(documents([f"{pattern} {rest}", f"{other} {rest}"])).collect()
    assert [row.n_removed for row in got] == [0, 0]


def test_all_marker_words_and_each_languages_common_words(spark, documents):
    dice = random.Random(3)
    marked = [" ".join(f"insult{''.join(dice.choices('abcdefgh', k=8))}" for _ in range(2500)) for _ in range(5)]  # made-up insults
    examples = spark.createDataFrame([(text, 1) for text in marked for _ in range(5)] + [("fine words", 0)], "text string, toxic int")
    assert len(quality_classifier.hostile_words(examples)) > 10_000
    texts = spark.createDataFrame([(f"the of {prose(i, 5)}", "en") for i in range(190)] + [(f"der und {prose(i, 5)}", "de") for i in range(10)], "text string, lang string")
    assert {"the", "of", "der", "und"} <= set(quality_classifier.common_words(texts, "text"))
