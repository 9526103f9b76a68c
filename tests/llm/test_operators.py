"""Every operator against a plain restatement of its result, over small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import bpe, exact_dedup, language_id, license_scan, line_dedup, packing, quality_classifier, quality_rules, simhash_dedup, substring_dedup
from tessera.llm.components import components

WORD = r"[^ \t-\r]+"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    """Made-up text."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefgh", k=3)) for _ in range(n))


def by_id(df, *columns):
    return {row.id: tuple(row[c] for c in columns) for row in df.collect()}


def test_license_phrases_and_places(documents):
    texts = ["All rights reserved. CC-BY! cc,by", "ccby general public\nlicense general public license", "all rights", None, "Licensed under CC BY-NC 4.0"]
    got = by_id(license_scan.scan(documents(texts)), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got == {
        0: (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"), 1: (7, 2, 1, 4, "gpl", "gpl"), 2: (2, 0, None, None, "", ""),
        3: (0, 0, None, None, "", ""), 4: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
    }


def test_notices_in_other_words(documents):
    texts = ["Apache License Version 2.0, January 2004", "// SPDX-License-Identifier: MIT", "under the GNU GPL v3", "the apache helicopter has a license"]
    got = by_id(license_scan.scan(documents(texts)), "n_base", "labels")
    assert got == {0: (0, "apache"), 1: (0, "mit"), 2: (0, "gpl"), 3: (0, "")}


def test_base_phrases_match_brute_force(documents):
    dice = random.Random(5)
    texts = ["".join(dice.choice(["CC", "by", "general", "public", "license", "all", "rights", "Reserved", "é"]) + dice.choice(" -\n") for _ in range(dice.randrange(60))) for _ in range(60)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = [(at, label) for phrase, label in license_scan.BASE for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        want[i] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
    assert by_id(license_scan.scan(documents(texts)), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


@pytest.mark.parametrize("block", [1024, 7])
def test_exact_duplicates(documents, block):
    long = prose(1, 2000)
    texts = ["a b", "ab", "a  b", "", None, " ", long, long.replace(" ", ""), long[:-1] + "z", "x" * 1024, "x" * 1025, long]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(i)
    want = {}
    for key, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(key.encode()).hexdigest()) for i in ids}
    assert by_id(exact_dedup.exact_duplicates(documents(texts), block=block), "keep_id", "group_size", "kept", "text_sha256") == want


def test_bpe_equals_the_tokenizer(documents):
    dice = random.Random(5)
    parts = ["a", "The", "'s", " ", "  ", "\n", "\x85", "é", "中", "½", "1", "!", ".", "<|endoftext|>", "́", "\U0001f600", "　", "\x00", "word"]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 12))) for _ in range(400)]
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = by_id(bpe.encode_decode(documents(texts), vocabulary("byte_bpe_50k.json")), "ids", "decoded")
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert got[i] == (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)), repr(text)


def test_best_fit_equals_piece_by_piece():
    dice = random.Random(6)
    for _ in range(100):
        capacity = dice.choice([5, 16, 31, 100])
        lengths = [dice.randint(1, capacity) for _ in range(dice.randint(0, 80))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(capacity - length)
        runs, used, taken = packing.best_fit(Counter(lengths), capacity), Counter(), set()
        for length, count in Counter(lengths).items():
            own = sorted((run for run in runs.tolist() if run[0] == length), key=lambda run: run[1])
            for number in range(count):
                _, first, sequence, each, offset = [run for run in own if run[1] <= number][-1]
                place = (sequence + (number - first) // each, offset + (number - first) % each * length)
                cells = {(place[0], place[1] + k) for k in range(length)}
                assert not cells & taken
                taken |= cells
                used[place[0]] += length
        assert sorted(capacity - n for n in used.values()) == sorted(rooms)


def test_packing_is_gapless_and_whole(documents):
    texts = ["", None, "Hello, world!", prose(2, 3000), "x İstanbul Σας"] + [prose(i, 40) for i in range(30)]
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack(documents(texts), vocabulary("word_bpe_49k.json"), capacity=256).collect()
    ids, ends = defaultdict(list), defaultdict(list)
    for row in sorted(pieces, key=lambda row: (row.id, row.piece)):
        assert row.start == len(ids[row.id]) and row.length <= 256
        ids[row.id] += np.frombuffer(row.ids, "<u4").tolist()
        ends[row.sequence_id].append((row.offset, row.offset + row.length))
    assert dict(ids) == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 256 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_quality_counts_and_outliers(documents):
    texts = [prose(i, 80 + i) + "." for i in range(60)] + [" ".join(f"{w}&&&" for w in prose(99, 90).split()), "a b c a b c a b\n\na b\na b", None]
    got = by_id(quality_rules.apply_rules(documents(texts)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert got[61] == (12, 12, 0, 1, 12, True, False) and got[62] == (0, 0, 0, 0, 0, True, False)
    assert all(got[i][6] for i in range(60)) and got[60][5:] == (False, False)


def test_outliers_in_partly_spam_and_small_groups(spark):
    # Made-up spam: two fifths of one source's texts, and one of two texts in a small source.
    spam = lambda i: " ".join(f"{w}&&&" for w in prose(i, 90).split())
    rows = [(i, prose(i, 80 + i) + ".", "en", "mixed") for i in range(60)] + [(i, spam(i), "en", "mixed") for i in range(60, 100)]
    rows += [(100, prose(100, 90), "en", "small"), (101, spam(101), "en", "small"), (102, spam(102), "xx", "alone"), (103, prose(103, 90), None, None)]
    got = by_id(quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "kept")
    assert {i for i, (kept,) in got.items() if not kept} == {*range(60, 100), 101, 102}


def test_mostly_repeated_lines_are_outlying(documents):
    # Made-up junk: two one-word lines again and again, between lines that differ.
    junk = "\n".join(f"{prose(200 + i, 3)}\nabc\nfed" for i in range(20))
    got = by_id(quality_rules.apply_rules(documents([prose(i, 80 + i) for i in range(60)] + [junk])), "base_failed", "kept")
    assert got == {i: (False, i < 60) for i in range(61)}


def test_repeated_passages(documents):
    shared, twice = prose(3, 40), prose(4, 35)
    texts = [f"a {shared} b", f"{shared}\n\nc d", f"{twice} e {twice}", prose(3, 34), prose(7, 200), None, "u " * 50]
    split = [re.findall(WORD, text or "") for text in texts]
    windows = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    want = {}
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert by_id(substring_dedup.remove_repeats(documents(texts), finish=substring_dedup.sha256), "n_words", "n_removed", "text") == want
    assert by_id(substring_dedup.remove_repeats(documents(texts)), "text")[1] == ("c d",)


def test_languages_and_mixtures(spark, documents):
    # Two made-up languages with letters of their own.
    dice = random.Random(8)
    say = lambda letters, n: " ".join("".join(dice.choices(letters, k=4)) for _ in range(n))
    examples = spark.createDataFrame([(say("abcde", 200), "aa") for _ in range(20)] + [(say("vwxyz", 200), "zz") for _ in range(20)], "text string, lang string")
    texts = [say("abcde", 50), say("vwxyz", 50), say("abcde", 150) + " " + say("vwxyz", 50), "123 !", None]
    got = [(row.lang_pred, round(row.score, 1), sorted(row.languages)) for row in language_id.identify(documents(texts), examples).orderBy("doc.doc_id").collect()]
    assert got[:2] == [("aa", 1.0, ["aa"]), ("zz", 1.0, ["zz"])] and got[3:] == [("und", 0.0, [])] * 2
    assert got[2][0] == "aa" and 0.6 < got[2][1] < 0.9 and got[2][2] == ["aa", "zz"]


def test_repeated_lines(documents):
    line = "a line of forty characters or even more than that"
    texts = [f"{line}\none\n{'p' * 25}\n{'q' * 25}\nend", f"{line}\ntwo\n{'p' * 25}\n{'q' * 25}", f"{'q' * 25}\n{'p' * 25}", f"x\n{line}\n{line}", None, line]
    assert by_id(line_dedup.remove_repeated_lines(documents(texts)), "n_lines", "n_removed", "text") == {
        0: (5, 0, texts[0]), 1: (4, 3, "two"), 2: (2, 0, texts[2]), 3: (3, 2, "x"), 4: (0, 0, None), 5: (1, 1, ""),
    }


def test_repeated_runs_of_any_length(documents):
    three, long = "\n".join(c * 15 for c in "abc"), "\n".join(["d" * 50, "e" * 5, "f" * 5])
    got = by_id(line_dedup.remove_repeated_lines(documents([three, f"x\n{three}\ny", long, f"{long}\nz"])), "text")
    assert got == {0: (three,), 1: ("x\ny",), 2: (long,), 3: ("z",)}
    # Every run of lines against every earlier one.
    dice = random.Random(11)
    texts = [[dice.choice(["", "a", "bb", "ccc", "dddddd", "e" * 9]) for _ in range(dice.randint(1, 14))] for _ in range(60)]
    seen, want = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for start in range(len(lines)):
            runs = [(end, tuple(lines[start:end])) for end in range(start + 1, len(lines) + 1)]
            gone |= {at for end, run in runs if run in seen and sum(map(len, run)) >= 8 for at in range(start, end)}
            seen |= {run for _, run in runs}
        want[i] = (len(gone), "\n".join(line for at, line in enumerate(lines) if at not in gone))
    assert by_id(line_dedup.remove_repeated_lines(documents(["\n".join(lines) for lines in texts]), least=8), "n_removed", "text") == want


def test_repeated_rows_with_many_lines(spark, documents):
    # Every round of doubling joins a text's lines with each other, which must not multiply repeated rows.
    long = "\n".join(prose(i, 12) for i in range(20))
    table = documents([long, "another text"])
    got = line_dedup.remove_repeated_lines(table.union(table).union(table)).collect()
    assert sorted((row.id, row.n_lines, row.n_removed) for row in got) == [(0, 20, 0)] * 3 + [(1, 1, 0)] * 3


def test_fingerprints_and_their_links(spark, documents):
    assert simhash_dedup.fingerprint(b"One  two\nTHREE", 3) == np.uint64(xxhash.xxh64_intdigest(b"one two three", 42)).astype(np.int64)
    assert simhash_dedup.fingerprint(b" ", 3) == 0
    dice = np.random.default_rng(9)
    centres = dice.integers(0, 1 << 63, 40, dtype=np.int64)
    flips = [int(sum(1 << int(b) for b in dice.choice(63, dice.integers(0, 6), replace=False))) for _ in range(1600)]
    prints = np.unique(np.concatenate([centres, np.repeat(centres, 40) ^ np.array(flips)]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = prints.copy()
    while ((new := np.where(near, want, np.iinfo(np.int64).max).min(1)) != want).any():
        want = new
    table = spark.createDataFrame([(int(x),) for x in prints], "fingerprint long")
    roots = dict(components(simhash_dedup.links(table, 3)).collect())
    assert [roots.get(int(x), int(x)) for x in prints] == want.tolist()


def test_thresholds_cover_every_pair():
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    parts = simhash_dedup.plan_parts(1000, both, 3)
    assert sorted(bit for bits, _ in parts for bit in bits) == list(range(64))
    assert sum(threshold for _, threshold in parts) == 3 - len(parts) + 1


def test_classifier_on_held_out_texts(spark, documents):
    dice = random.Random(10)
    common = ["the", "of", "and", "is", "to"]
    say = lambda *extra: " ".join(dice.choice(common) if dice.random() < 0.4 else "".join(dice.choices("abcdefgh", k=4)) for _ in range(60)) + " " + " ".join(extra) + ". so. it. is."
    toxic = lambda: say("grumblefoo", "snarlbar")  # made-up insults
    examples = spark.createDataFrame([(say(), 0) for _ in range(80)] + [(toxic(), 1) for _ in range(20)], "text string, toxic int")
    texts = [say() for _ in range(150)] + [toxic() for _ in range(30)] + [" ".join(f"{w}$$$" for w in say().split()) for _ in range(30)]
    got = by_id(quality_classifier.classify(documents(texts), examples), "kept")
    assert np.mean([got[i][0] for i in range(150)]) > 0.95 and not any(got[i][0] for i in range(150, 210))


OPERATORS = {
    "licences": license_scan.scan,
    "exact duplicates": exact_dedup.exact_duplicates,
    "bpe": lambda docs: bpe.encode_decode(docs, vocabulary("byte_bpe_50k.json")),
    "rules": quality_rules.apply_rules,
    "passages": substring_dedup.remove_repeats,
    "languages": lambda docs: language_id.identify(docs, docs),
    "lines": line_dedup.remove_repeated_lines,
    "near duplicates": simhash_dedup.near_duplicates,
    "classifier": lambda docs: quality_classifier.classify(docs, docs.selectExpr("text", "0 AS toxic")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    """One result row for each input row, whatever it holds."""
    assert len(OPERATORS[name](odd).collect()) == odd.count()
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_packing_odd_and_empty_tables(odd):
    packed = packing.pack(odd, vocabulary("word_bpe_49k.json")).collect()
    assert sum(row.piece == 0 for row in packed) == odd.count()
    assert packing.pack(odd.limit(0), vocabulary("word_bpe_49k.json")).collect() == []


@pytest.mark.parametrize("stage", [language_id.keep_identified, line_dedup.drop_repeated_lines, simhash_dedup.keep_one_of_each, substring_dedup.drop_repeated_passages])
def test_stages_keep_the_columns(spark, odd, stage):
    for table in (odd, odd.limit(0)):
        kept = stage(spark, table, "")
        assert kept.dtypes == table.dtypes
        assert set(kept.select("doc_id").collect()) <= set(table.select("doc_id").collect())
