"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardiolens.llm import (
    decontaminate,
    language_model,
    line_crf,
    line_rules,
    near_duplicates,
    quote_threads,
    repeated_passages,
    sentence_pieces,
    shingles,
    token_codes,
    url_filter,
)
from cardiolens.llm.groups import colliding_pairs, connected
from cardiolens.llm.spans import SpanEncoder

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string"
ODD = [None, "", " \t\n", "word", "two words", "\n\n", "é " * 30, "a\x0bb\x0cc\rd", "x" * 3000, "中文没有空格", "same same same same"]


def prose(seed: int, words: int, start: int = 0) -> str:
    """Sentences of invented words, eleven to a line."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("aeioumnrstl", k=pick.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 11]) + "." for i in range(start, words, 11))


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t) for i, t in enumerate(texts)], DOCS)


def with_extra(docs):
    return docs.selectExpr("*", "1 as n", "'x' as key", "2 as score", "3 as id")


def test_line_rules_count_like_brute_force(spark):
    texts = [*ODD, prose(1, 200), "one two three " * 40, prose(2, 90) + "\nHome | News | Sport | Contact\n" + prose(20, 90)]
    for row in line_rules.clean_documents(with_extra(frame(spark, texts))).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(WORD, text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row["kept"] == (row["doc_id"] in (11, 13))
    assert "Sport" not in row["clean_text"]


def test_word_counts_of_the_language_model(spark):
    texts = [*ODD, *[prose(i, 60) for i in range(20)], "Same words AND same words", "same words and SAME words"]
    learned = [i % 4 > 0 for i in range(len(texts))]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(WORD, (t or "").translate(low)), None] for t in texts]
    counts = Counter(w for t, yes in zip(tokens, learned) if yes for w in t)
    room = counts.total() + len(counts) + 1
    found = language_model.score_texts(with_extra(frame(spark, texts)), quote_threads.F.col("doc_id") % 4 > 0).collect()
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / room) for w in own))
        assert np.isfinite(row["score"]) and row["score"] < 0


def test_class_chances_sum_to_one():
    active = language_model.features(language_model.tokens(pa.array(["a b c", None, "d"])))
    weights = np.random.default_rng(1).normal(size=(language_model.FEATURES * language_model.BUCKETS + 1, language_model.CLASSES))
    assert language_model.class_chances(weights, active).sum(axis=1) == pytest.approx(1)


def test_word_chances_sum_to_one_within_a_class():
    rng = np.random.default_rng(2)
    trees = language_model.word_trees(rng.integers(1, 100, (language_model.CLASSES, 256)).astype(float))
    weights = rng.normal(size=1 << language_model.NODE_BITS)
    context = np.repeat(rng.integers(0, 2**63, (language_model.FEATURES, 1)).astype(np.uint64), 256, axis=1)
    chances = language_model.word_chances(weights, trees, context, np.full(256, 5), np.arange(256))
    assert (10**chances).sum() == pytest.approx(1, abs=1e-4)


def test_context_tells_words_of_one_class_apart(spark):
    """Both last words end alike and are equally frequent, so only the word before says which is likelier."""
    texts = ["red ring", "blue king"] * 100 + ["red king", "blue ring"]
    kinds = language_model.tokens(pa.array(["ring king"])).kind
    assert kinds[0] == kinds[1]
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(frame(spark, texts), quote_threads.F.col("doc_id") < 200).collect()}
    assert found[0] > found[200] + 0.1 and found[1] > found[201] + 0.1


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 300)
    edited = base.replace(base.split()[100], "changed", 1)
    texts = [*ODD, base, base, edited, prose(4, 300), base[:len(base) // 2]] + [base + f" tail{i}" for i in range(60)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(with_extra(frame(spark, texts))).collect()}
    assert len(classes) == len(texts)
    group = {11, 12, 13, *range(16, 76)}
    assert {i for i, c in classes.items() if c == 11} == group
    assert all(c == i for i, c in classes.items() if i not in group)


def test_copies_in_a_large_group_stay_linked(spark):
    """Most texts are copies with one other word each, 0.9 alike; what they share is frequent and weighs little."""
    base = prose(60, 100).split()
    texts = [" ".join([*base[:50], f"other{i}", *base[51:]]) for i in range(400)] + [prose(5000 + i, 60) for i in range(100)]
    docs = frame(spark, texts)
    pair = [pa.array([texts[i]]) for i in (0, 1)]
    rarity = near_duplicates.shingle_rarity(docs)
    one, two = (dict(zip(x.shingle.tolist(), shingles.weights(x, rarity).tolist())) for x in map(shingles.shingles, pair))
    shared = sum(one[k] for k in one.keys() & two.keys())
    assert shared / (sum(one.values()) + sum(two.values()) - shared) < near_duplicates.SIMILAR < shingles.similarity(*pair)[0]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: 0 if i < 400 else i for i in range(500)}


def test_similar_texts_of_one_template_are_all_linked(spark):
    """Forms are 0.74 alike and stay apart; each has one copy with a few other words at the end, 0.83 alike."""
    form = prose(30, 170).split()
    texts = []
    for i in range(150):
        own = prose(1000 + i, 27).split()
        texts += [" ".join(form + own), " ".join(form + own[:9] + prose(3000 + i, 18).split())]
    expected = {i: i - i % 2 for i in range(len(texts))}
    pairs = shingles.similarity(pa.array([texts[0], texts[0]]), pa.array([texts[1], texts[2]]))
    assert pairs[0] > near_duplicates.SIMILAR > pairs[1]
    rows = spark.createDataFrame([(i, 1) for i in range(len(texts))], "id long, key long")
    found = near_duplicates.similar_groups(rows, colliding_pairs(rows), frame(spark, texts), near_duplicates.SIMILAR)
    assert {r["id"]: r["root"] for r in found.collect()} == expected


def test_connected_groups_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 180)] + [(7, 7)]
    found = {r["id"]: r["root"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 if i < 60 else 100 for i in [*range(51), *range(100, 180)]}


def test_repeated_passages_stay_once(spark):
    passage = prose(5, 66)
    texts = [*ODD, prose(6, 80) + "\n" + passage, passage + "\n" + prose(7, 80), prose(8, 80), prose(9, 40) + "\n" + passage]
    docs = with_extra(frame(spark, texts))
    found = repeated_passages.repeated_passages(docs)
    assert {r["doc_id"] for r in found.collect()} == {11, 12, 14}
    left = {r["doc_id"]: r["text"] for r in repeated_passages.without_copies(docs, found).collect()}
    assert left == {i: t for i, t in enumerate(texts)} | {12: prose(7, 80), 14: prose(9, 40)}


def runs_of_fifty(texts) -> dict[tuple, set[int]]:
    """The documents that hold each run of 50 words."""
    found = {}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        for k in range(len(words) - 49):
            found.setdefault(tuple(words[k:k + 50]), set()).add(i)
    return found


def test_passages_inside_lines_match_brute_force(spark):
    """Passages of 50 to 90 words stand anywhere in longer lines; all their copies are found, and one stays."""
    pick = random.Random(12)
    passages = [prose(100 + i, 50 + i).replace("\n", " ") for i in range(0, 40, 4)]
    texts = [*ODD, "same " * 70, "same " * 90]
    for i in range(60):
        own = [prose(300 + 3 * i + k, pick.randint(6, 60)).replace("\n", " ") for k in range(3)]
        texts.append(" ".join([own[0], passages[i % 10], own[1], passages[(i * 7 + 3) % 10], own[2]] if i % 3 else own))
    docs = frame(spark, texts)
    found = repeated_passages.repeated_passages(with_extra(docs)).collect()
    covered = {(r["doc_id"], k) for r in found for k in range(r["first_word"], r["first_word"] + r["n_words"])}
    repeated = {run: own for run, own in runs_of_fifty(texts).items() if len(own) > 1}
    words = [re.findall(WORD, t or "") for t in texts]
    expected = {(i, k + j) for i, own in enumerate(words) for k in range(len(own) - 49) if tuple(own[k:k + 50]) in repeated for j in range(50)}
    # Similar paragraphs at the end of a passage may differ in their last word.
    assert expected <= covered and len(covered - expected) < 0.01 * len(expected)
    left = repeated_passages.without_copies(docs, repeated_passages.repeated_passages(docs)).orderBy("doc_id").collect()
    held = runs_of_fifty([r["text"] for r in left])
    assert all(len(held[run]) == 1 for run in repeated)


def test_edited_passages_count_as_one(spark):
    passage = prose(130, 100).split()
    edited = [*passage[:45], "other", *passage[46:]]
    texts = [" ".join([prose(131, 30), *passage]), " ".join([prose(132, 30), *edited, prose(133, 30)])]
    found = {r["doc_id"]: (r["first_word"], r["n_words"]) for r in repeated_passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {0: (30, 100), 1: (30, 100)}


def test_passages_beyond_one_megabyte(spark):
    """A passage behind a million letters of other text."""
    passage = prose(140, 80)
    texts = ["\n".join(prose(1000 + i, 900) for i in range(220)) + " " + passage, passage]
    docs = frame(spark, texts)
    assert len(texts[0]) > 1 << 20
    found = repeated_passages.repeated_passages(docs)
    assert {r["doc_id"]: r["n_words"] for r in found.collect()} == {0: 80, 1: 80}
    assert [r["text"] for r in repeated_passages.without_copies(docs, found).orderBy("doc_id").collect()] == [texts[0], ""]


def test_benchmark_items_are_found_when_edited(spark):
    item = prose(10, 44)
    words = item.replace("\n", " ").split()
    words[9], words[23] = "OTHER", words[23].upper()
    texts = [*ODD, prose(11, 50) + " " + item, prose(12, 50) + " " + " ".join(words[:30] + words[31:]) + " " + prose(13, 50), prose(14, 400)]
    items = spark.createDataFrame([(1, item), (2, prose(15, 40)), (3, None), (4, "short"), (5, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.contaminated(with_extra(frame(spark, texts)), items).collect()}
    assert found.keys() == {(11, 1), (12, 1)} and found[11, 1] == 1


def test_edited_benchmark_items_are_found_in_many_documents(spark):
    """The same edited copy, with fewer than half of the item's four-word sequences left, in 20 documents."""
    item = prose(40, 44).split()
    edited = [f"other{i}" if i % 7 == 3 else w for i, w in enumerate(item[:33])] + item[33:]
    edited[36] = edited[41] = "other"
    texts = [prose(50 + i, 60) + " " + " ".join(edited) for i in range(20)] + [prose(80, 60)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.contaminated(frame(spark, texts), items).collect()} == set(range(20))


def test_long_parts_of_long_benchmark_items_are_found(spark):
    """60 words from anywhere in an item of 700, and 30 words, which are too few."""
    item = prose(90, 700).split()
    texts = [prose(91 + i, 40) + " " + " ".join(item[a:a + 60]) + " " + prose(191 + i, 40) for i, a in enumerate(range(0, 641, 32))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(300, 101))], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, [*texts, " ".join(item[200:230]), " ".join(item)]), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 1) for i in range(len(texts))] + [(len(texts) + 1, 1)]
    assert all(r["first_word"] <= 45 and r["last_word"] >= 85 for r in found if r["doc_id"] < len(texts))


def test_token_codes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    codes = token_codes.pack(ids)
    for a, b in ((0, 3000), (511, 1025), (7, 8), (3000, 3000), (0, 0)):
        assert (token_codes.unpack(codes, a, b) == ids[a:b]).all()


def test_token_files_hold_the_tokenizer_ids(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*ODD, prose(16, 100), "it's 'so',  well\n\n done!!   x 　 y", "\n"]
    token_codes.write_token_codes(with_extra(frame(spark, texts)), file, f"{scratch}/codes")
    start = 0
    for row in token_codes.document_index(spark, f"{scratch}/codes").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    every = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]
    for a, b in ((0, 1), (3, 90), (start - 2, start + 5), (start, start + 1)):
        found = token_codes.tokens_at(spark, f"{scratch}/codes", a, b).orderBy("position").collect()
        assert [tuple(r) for r in found] == list(enumerate(every))[a:b]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    file = sentence_pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [*ODD, prose(17, 100), "  two  spaces ", "a" * 500, "emoji 😀"]
    for row in sentence_pieces.encode_documents(with_extra(frame(spark, texts)), file).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]] or "") and row["exact"]


def test_unigram_paths_are_the_best():
    words = ["ab", "a", "b", "abc", "c", "bc"]
    scores = np.array([-2.0, -1.5, -1.5, -6.0, -1.0, -1.2])
    keys = np.array([sentence_pieces._prefix_sums(sentence_pieces._codes([w], len(w)))[0, -1] for w in words])
    order = np.argsort(keys)
    model = sentence_pieces.Pieces([w.encode() for w in words], keys[order], order.astype(np.int32), scores[order], 3, 9, None, False)
    ids, sizes = SpanEncoder(lambda texts: sentence_pieces.encode_words(model, texts))(
        np.frombuffer(b"abcab", np.uint8), np.array([0, 3]), np.array([3, 5]))
    assert ids.tolist() == [1, 5, 0] and sizes.tolist() == [2, 1]


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Example.org/es/1?x=/en/1", "https://example.org/en/12", "http://x.org", "http://x.org/", "http://b.com/fr/1#a",
            "http://com/de/", "http://notexample.org/es/", "http://a.net/x"] + [f"http://h{i}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(with_extra(pages)).collect()}
    assert [found[i]["rule"] for i in range(11)] == [None, None, None, "example.org/es/", "example.org/en/1", None, "org/", "com/fr/", "com/de/", "org/", None]
    assert found[3]["host"] == "a.example.org" and found[3]["path"] == "/es/1" and found[4]["verdict"] == "block"
    assert {r["verdict"] for r in found.values()} == {"allow", "block"} and len(found) == len(urls)
    assert {r["verdict"] for r in url_filter.judge_urls(pages.filter("page_id < 3")).collect()} == {"allow"}


def test_line_field_separates_held_out_documents(spark):
    def junk(i):
        return "\n".join("!! ".join(line.upper().split()) + "!!" for line in prose(i, 80).split("\n"))

    texts = [*ODD, *[junk(i) if i % 3 == 0 else prose(i, 80) for i in range(120)]]
    labels = spark.createDataFrame([(i, int((i - 11) % 3 > 0)) for i in range(11, 91)] + [(None, 1), (12, None)], "doc_id long, quality int")
    docs = with_extra(frame(spark, texts))
    scores = {r["doc_id"]: r["score"] for r in line_crf.score_documents(docs, line_crf.train(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert all((scores[i] >= line_crf.THRESHOLD) == ((i - 11) % 3 > 0) for i in range(91, 131))


def test_quotes_link_replies(spark):
    rows = [(1, "a", 1, "Where do we meet?\nAnd when?"), (2, "a", 2, "> Where do  we MEET?\nAt noon."), (2, "a", 2, "> Where do  we MEET?\nAt noon."),
            (3, "a", 3, "On Monday Ann wrote:\n> > Where do we meet?\n> At noon.\nFine."), (4, "b", 4, "> At noon.\nOther mailbox"),
            (5, "a", 5, None), (6, "a", 6, ""), (None, "a", 7, "no id"), (8, None, 8, "> And when?")]
    found = {r["message_id"]: r for r in quote_threads.conversations(
        with_extra(spark.createDataFrame(rows, "message_id long, scope string, sent long, text string"))).collect()}
    assert {i: (r["conversation_id"], r["parent_id"], r["depth"]) for i, r in found.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (6, None, 0), 8: (8, None, 0)}
    assert found[3]["text"] == "Fine."


def test_repeated_lines_link_to_their_latest_writer(spark):
    rows = [(1, 1, "Lunch?"), (2, 2, "> Lunch?\nYes."), (3, 3, "Is the report done?"), (4, 4, "> Is the report done?\nYes.\nIt is on your desk."),
            (5, 5, "> Yes.\nGood."), (6, 6, "> Yes. It is\n> on your desk.\nThanks."), (7, 7, "Yes."), (8, 8, ">> Lunch?\n> Yes.\nWhere?"),
            (9, 9, "> Yes.\n> It is on your desk.\nYes.")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string").selectExpr("*", "'a' as scope")
    found = {r["message_id"]: r["parent_id"] for r in quote_threads.conversations(messages).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 4, 7: None, 8: 7, 9: 4}


def test_writers_match_brute_force(spark):
    """Few different passages and many messages, so that one passage spans several slices."""
    pick = random.Random(5)
    rows = [(i, pick.choice("ab"), pick.randint(0, 150), pick.randint(0, 1), pick.choice([1, 1, 1, 1, 2, 3])) for i in range(600)]
    found = spark.createDataFrame([(i, s, t, level, level == 0, h, 5) for i, s, t, level, h in rows],
                                  "message_id long, scope string, sent long, level int, written boolean, hash long, size int")
    wanted = {}
    for i, s, t, level, h in rows:
        earlier = [(u, j) for j, other, u, own, g in rows if own == 0 and (other, g) == (s, h) and (u, j) < (t, i)]
        if level and earlier:
            wanted[i] = max(earlier)[1]
    assert {r["message_id"]: r["writer"]["message_id"] for r in quote_threads.with_writers(found).collect()} == wanted


def test_own_text_stays_as_written(spark):
    own = "Hello,\n\n    an indented line\nOn page 4 the author wrote:\nnothing of note.\n"
    text = "On Monday Ann wrote:\n\n> On page 4 the author wrote:\n>> Older\n> Newer\n" + own
    messages = spark.createDataFrame([(1, "a", 1, text)], "message_id long, scope string, sent long, text string")
    assert quote_threads.conversations(messages).first()["text"] == "\n" + own


def test_empty_tables(spark, scratch):
    docs = frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    token_codes.write_token_codes(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch}/none")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    messages = spark.createDataFrame([], "message_id long, scope string, sent long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (line_rules.clean_documents(docs), near_duplicates.near_duplicates(docs), repeated_passages.repeated_passages(docs),
                   decontaminate.contaminated(docs, items), token_codes.document_index(spark, f"{scratch}/none"),
                   sentence_pieces.encode_documents(docs, sentence_pieces.default_model()), quote_threads.conversations(messages),
                   line_crf.score_documents(docs, line_crf.train(docs, labels)), url_filter.judge_urls(pages),
                   language_model.score_texts(docs, quote_threads.F.lit(True))):
        assert result.count() == 0
