"""Corpus operators against brute force and round trips, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import (decontamination, language, language_model, near_duplicates, packing, quality, repeats, store, token_counts,
                          token_files, tokens, web_archive)
from cardlake.llm.ngram_trie import LOG_STEPS, EliasFano, Trie, probability

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(words))


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "a", "été ÉTÉ, naïve!", "x\x01y \x01 <|endoftext|> don't", "la " * 5000, "same text here", "same text here"]


def test_quality_counts_equal_brute_force(spark):
    texts = [*ODD, prose(1, 60) + "\n" + prose(2, 9) + "\n" + prose(1, 60) + "\n" + prose(2, 9), "#a $b\n \n#a $b\n#a $b"]
    for row in quality.add_statistics(corpus(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 8))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_decision_list_finds_a_conjunction():
    x = np.random.default_rng(1).random((4000, 3))
    bad = (x[:, 0] > 0.7) & (x[:, 1] <= 0.4)
    rules = quality.learn_rules(x[:3000], bad[:3000], ["a", "b", "c"])
    found = np.any([quality._covers(r, x[3000:], ["a", "b", "c"]) for r in rules], axis=0)
    assert (found == bad[3000:]).mean() > 0.97
    assert quality.learn_rules(x, np.zeros(4000, bool), ["a", "b", "c"]) == []


def test_language_of_held_out_and_odd_texts(spark):
    german = ["der schöne hund läuft über die straße und schläft", "wir müssen heute noch früh nach hause gehen"]
    english = ["the quick dog runs over the street and then sleeps", "we have to go back home early this evening"]
    rows = [(t, "de") for t in german] + [(t, "en") for t in english] + [("weder noch", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["die hunde schlafen über der straße", "the dogs sleep over this street", *ODD, "123 !?"]
    documents = corpus(spark, texts).withColumn("score", F.lit("clash"))
    got = {r.doc_id: r for r in language.identify(documents, profiles).collect()}
    assert (got[0].lang_pred, got[1].lang_pred) == ("de", "en")
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {2, 3, 4, len(texts) - 1}
    assert {r.lang_pred for r in language.identify(documents, {}).collect()} == {"und"}


def test_texts_in_an_unknown_script_are_not_kept(spark):
    english = ["the quick dog runs over the street and then sleeps", "we have to go back home early this evening"] * 9
    texts = [*english, "собака быстро бежит по улице", "собака быстро бежит по улице to"]
    documents = corpus(spark, texts).withColumn("lang", F.when(F.col("doc_id") < len(english), "en"))
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert {r.doc_id for r in kept.collect()} == set(range(len(english)))


def test_edit_distance_equals_the_table():
    pick = random.Random(3)
    for _ in range(300):
        a, b = ([pick.randint(0, 3) for _ in range(pick.randint(n, 90))] for n in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert decontamination.edit_distance(a, b) == min(row)


def test_leaks_with_edits(spark):
    item = prose(5, 30)
    words = item.split()
    edited = " ".join([*words[:5], "changed", *words[6:17], *words[18:]])
    texts = [prose(6, 80), f"{prose(7, 40)} {item.upper()}! {prose(8, 9)}", f"{prose(9, 3)} {edited}", " ".join(words[:15]), *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, prose(10, 30)), (3, None), (4, "la")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.leaks(corpus(spark, texts), benchmark).collect()}
    short = {(i, 4): 0 for i, t in enumerate(texts) if re.search(r"\bla\b", t or "")}
    assert short and got == {(1, 1): 0, (2, 1): 2} | short
    assert decontamination.leaks(corpus(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    item = prose(11, 7)
    texts = [f"{prose(12, 20)} {item}, {prose(13, 20)}", f"{prose(12, 20)} {item.rsplit(' ', 1)[0]} changed"]
    found = decontamination.leaks(corpus(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(0, 1, 0, 7)]


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 120).split() for i in range(20, 24)]
    texts = [" ".join(b) for b in base]
    for i in range(12):
        copy = list(base[i % 4])
        copy[(i * 9) % 120] = "edit"
        texts.append(" ".join(copy))
    texts += [texts[0], prose(30, 200), *ODD]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            alike = (texts[i] or "") == (texts[j] or "") or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j]))
            if alike:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(corpus(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(group))


def test_long_pages_of_one_template_are_told_apart_by_their_sketches(spark, monkeypatch):
    compared, head = [], prose(35, 900)
    similar = near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, texts: compared.append(pairs.count()) or similar(pairs, texts))
    texts = [f"{head} {prose(1000 + i, 330)}" for i in range(60)] + [f"{head} {prose(1000, 330)} more"]
    groups = [r.group_id for r in near_duplicates.near_duplicate_groups(corpus(spark, texts)).orderBy("doc_id").collect()]
    assert groups == [*range(60), 0] and sum(compared) < 60


def test_sketches_of_different_sizes_bound_the_difference():
    pick = np.random.default_rng(3)
    shared, own = (pick.integers(0, 1 << 62, n).astype(np.uint64) for n in (500, 40))
    text = np.repeat([0, 1], [540, 500])
    odd, begins = near_duplicates.odd_places(text, np.concatenate([shared, own, shared]), 2)
    long, short = odd[begins[0]: begins[1]], odd[begins[1]: begins[2]]
    assert (len(long), len(short)) == (32, 16)
    differ = sum(int(x).bit_count() for x in (long[:16] ^ long[16:] ^ short).view(np.uint64))
    assert 30 <= differ <= 40 and differ % 2 == 0


def test_a_line_repeated_in_one_of_two_texts_leaves_them_near_duplicates(spark):
    texts = []
    for i in range(12):
        line, rest = prose(600 + i, 10), prose(700 + i, 104)
        texts += [f"{line} {line} {rest}", f"{line} " * 1000 + rest]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(corpus(spark, texts)).collect()}
    assert sum(got[i + 1] == i for i in range(0, 24, 2)) >= 11


def test_documents_joined_to_different_pivots_are_compared(spark):
    """Each text of a chain is like the next one alone; its ends are the pivots of the one bucket."""
    words, chain = prose(50, 200).split(), []
    for step in range(4):
        for at in range(4):
            words[step * 48 + at * 12] = f"edit{step}"
        chain.append(" ".join(words))
    docs = corpus(spark, [chain[0], chain[3], chain[1], chain[2]])
    members = near_duplicates.band_keys(docs).select(F.lit(1).cast("long").alias("key"), "doc_id", *near_duplicates.SKETCH)
    groups = near_duplicates._groups(members, docs)
    assert sorted(tuple(r) for r in groups.collect()) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_links_that_no_band_shows_are_found(spark, monkeypatch):
    """One word of 49 changed leaves exactly 0.8 of the shingles, two leave less; with one long band, similar texts share none."""
    monkeypatch.setattr(near_duplicates, "BANDS", 1)
    monkeypatch.setattr(near_duplicates, "BAND_ROWS", 100)
    texts = []
    for i in range(12):
        words = prose(800 + i, 49).split()
        texts += [" ".join(words), " ".join([*words[:9], "edit", *words[10:]]), " ".join([*words[:20], "one", *words[21:30], "two", *words[31:]])]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(corpus(spark, texts)).collect()}
    assert got == {i: i - (i % 3 == 1) for i in range(36)}


def test_rarest_shingles_leave_frequent_ones_out():
    shingle = np.arange(20, dtype=np.uint64)
    frequent = np.arange(1, 18, dtype=np.uint64), np.arange(17, 0, -1).astype(np.int8)
    rarest, begins = near_duplicates.rarest_shingles(np.repeat([0, 2], 10), shingle, 3, frequent)
    assert begins.tolist() == [0, 3, 3, 6] and rarest.tolist() == [0, 9, 8, 18, 19, 17]


def test_repeated_lines_leave_the_signature_as_it_is(spark):
    line, rest = prose(51, 10), prose(52, 60)
    few, many = near_duplicates.band_keys(corpus(spark, [f"{line} {line} {rest}", f"{line} " * 300 + rest])).collect()
    assert few["keys"] == many["keys"]


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared = prose(40, 70)
    texts = [f"{prose(41, 50)} {shared} {prose(42, 50)}", f"{prose(43, 31)} {shared}", prose(44, 150), *ODD[:6]]
    documents = corpus(spark, texts)
    passages = repeats.repeated_passages(documents)
    rows = passages.collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(1, 0)}
    for row in rows:
        assert texts[1].encode()[row.start: row.start + row["size"]].decode() in shared
    cut = {r.doc_id: r.text for r in repeats.remove_passages(documents, passages).collect()}
    assert {i for i, t in enumerate(texts) if cut[i] != t} == {1}
    assert len(cut[1].split()) < 31 + 35


def test_passages_of_text_that_repeats_itself_are_found(spark):
    line = prose(80, 6)
    texts = [f"{prose(81, 30)} {' '.join([line] * 40)} {prose(82, 30)}", f"{prose(83, 30)} {' '.join([line] * 40)} {prose(84, 30)}",
             "la " * 80, f"{prose(85, 9)} {'la ' * 200}{prose(86, 9)}"]
    rows = repeats.repeated_passages(corpus(spark, texts)).collect()
    assert [(r.n_words, r.first_doc_id) for r in rows if r.doc_id == 1] == [(240, 0)]
    held = {w for r in rows if r.doc_id == 3 for w in range(r.start, r.start + r["size"])}
    assert held >= {m.start() for m in re.finditer(r"\bla\b", texts[3])} and {r.doc_id for r in rows} == {1, 3}


def test_passages_are_judged_by_their_true_length(spark):
    texts = []
    for i in range(60):
        shared = prose(100 + i, 49 + i % 4)
        texts += [f"{prose(200 + i, 20)} {shared} {prose(300 + i, 20)}", f"{prose(400 + i, 9)} {shared} {prose(500 + i, 30)}"]
    got = {(r.doc_id, r.first_doc_id, r.n_words) for r in repeats.repeated_passages(corpus(spark, texts)).collect()}
    assert got == {(2 * i + 1, 2 * i, 49 + i % 4) for i in range(60) if i % 4}


def test_first_document_holds_the_whole_passage(spark):
    a, b, c = (prose(i, 60) for i in (90, 91, 92))
    few = random.Random(5)
    texts = [f"{a} {b}", f"{b} {c}", f"{a} {b} {c}", *(" ".join(few.choices(["la", "lo"], [9, 1], k=400)) for _ in range(12)), "la " * 300]
    rows = repeats.repeated_passages(corpus(spark, texts), 20).collect()
    assert {r.first_doc_id for r in rows if r.doc_id == 2} == {0, 1}
    for r in rows:
        passage = texts[r.doc_id].encode()[r.start: r.start + r["size"]].decode().split()
        assert len(passage) == r.n_words >= 20 and f" {' '.join(passage)} " in f" {' '.join(texts[r.first_doc_id].split())} "


def test_new_words_are_found_without_listing_the_known_ones(tokenizer):
    class Known(dict):
        def keys(self):
            raise AssertionError("this takes longer the more words are known")

    encoder = tokens.WordEncoder(tokenizer)
    encoder._known = Known()
    texts = [b"one new word, and One more.", b"one more new word; 42 more"]
    want = tokens.encoder(tokenizer).encode(texts)
    assert encoder.encode(texts) == encoder.encode(texts) == want


def test_ids_equal_the_tokenizer(tokenizer):
    encoder = tokens.encoder(tokenizer)
    texts = [*ODD, "ΟΔΟΣ Σ. İstanbul a.b ... ① 12a", prose(50, 300).title()]
    want = encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert encoder.encode([t and t.encode() for t in texts]) == [np.array(w.ids, "<u4").tobytes() for w in want]


def test_blocks_decode_from_any_place():
    ids = np.random.default_rng(2).zipf(1.3, 700_000).clip(0, 40_000).astype(np.uint32)
    table = token_files.Frequencies.from_bytes(token_files.Frequencies.of(np.bincount(ids)).to_bytes())
    data = token_files.encode_block(ids, table)
    assert len(data) < 2 * len(ids)
    for first, last in ((0, None), (0, 1), (262_143, 262_146), (699_999, 700_000), (5, 5)):
        assert np.array_equal(token_files.decode_block(data, table, first, last), ids[first:last])


def test_token_files_keep_order_and_ids(spark, tokenizer):
    documents = corpus(spark, [*ODD, prose(51, 900)]).orderBy(F.desc("doc_id"))
    index, folder = token_files.store_documents(documents, tokenizer)
    rows = sorted(token_files.read(spark, index, folder).collect())
    start, encoder = 0, tokens.encoder(tokenizer)
    for row, text in zip(rows, [*ODD, prose(51, 900)], strict=True):
        want = encoder.encode([text and text.encode()])[0] + b"\1\0\0\0"
        assert (row.start, bytes(row.ids)) == (start, want)
        start += len(want) // 4
    index, folder = token_files.store_documents(documents.limit(0), tokenizer)
    assert token_files.read(spark, index, folder).count() == 0


def test_fullest_equals_trying_all_sets():
    pick = random.Random(4)
    for _ in range(200):
        lengths = [pick.randint(1, 40) for _ in range(pick.randint(0, 9))]
        room = pick.randint(1, 90)
        best = max(s for s in (sum(x for i, x in enumerate(lengths) if m >> i & 1) for m in range(1 << len(lengths))) if s <= room)
        taken = packing.fullest(dict(Counter(lengths)), room)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(n <= lengths.count(k) for k, n in taken.items())


def test_packing_places_every_id_once(spark, tokenizer):
    texts = [*ODD, *(prose(60 + i, 30 + 7 * i) for i in range(60))]
    rows = packing.pack(corpus(spark, texts).coalesce(1), tokenizer, capacity=256).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for i, text in enumerate(texts):
        want = tokens.encoder(tokenizer).encode([text and text.encode()])[0] + b"\1\0\0\0"
        assert b"".join(ids for _, ids in sorted(documents[i])) == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(sum(n for _, n in p) < 256 for p in sequences.values()) <= 1


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (4, "c", ""), (5, "d", "only")]
    index, folder = web_archive.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in web_archive.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert bytes(got[2].payload).decode() == "<p>é</p>"
    assert web_archive.read_records(index.where("page_id = 5"), folder).count() == 1


def test_totals_follow_changes_and_ignore_repeats(spark, tokenizer):
    def state(texts):
        return token_counts.count_tokens(corpus(spark, texts), tokenizer, "v1")

    totals = token_counts.TokenTotals(spark, store.new_folder(spark, "totals"))
    assert totals.totals().count() == 0
    before, after = state(["one two", "three", None]), state(["one two", "three four five"])
    assert totals.commit("a", token_counts.changes(None, before))
    changed = token_counts.changes(before, after)
    assert totals.commit("b", changed) and not totals.commit("b", changed)
    assert [tuple(r) for r in totals.totals().collect()] == [("s", "en", "v1", 2, 5)]


def test_elias_fano_and_trie_round_trip():
    random_ = np.random.default_rng(5)
    values = np.unique(random_.integers(0, 10**9, 5000))
    coded = EliasFano(EliasFano.encode(values))
    assert np.array_equal(coded[np.arange(len(values))], values)
    assert np.array_equal(coded.find(values), np.arange(len(values)))
    absent = np.setdiff1d(random_.integers(0, 2 * 10**9, 5000), values)
    assert (coded.find(absent) == -1).all()
    pairs = np.unique(random_.integers(0, 300 * 300, 4000))
    chance = random_.uniform(1e-6, 1, len(pairs))
    trie = Trie(Trie.encode(pairs // 300, pairs % 300, chance, 300))
    every = np.arange(300 * 300)
    got = probability(trie.codes(every // 300, every % 300))
    assert np.allclose(got[pairs], chance, rtol=1e-3) and (np.delete(got, pairs) == 0).all()


def test_scores_equal_a_dictionary_model(spark):
    texts = [*ODD, *(prose(70 + i % 7, 40) for i in range(12))]
    held = {i: i % 5 == 0 for i in range(len(texts))}
    documents = corpus(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    split = [[w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
              for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"] for t in texts]
    words, pairs = Counter(), Counter()
    for i, text in enumerate(split):
        if not held[i]:
            words.update(text)
            pairs.update(zip(["\n", *text], text))
    total = sum(words.values())
    share = language_model.CONTEXT_SHARE
    for row in language_model.score(documents).collect():
        text, base, score = split[row.doc_id], 0.0, 0.0
        for before, word in zip(["\n", *text], text):
            alone = (words[word] + 0.1) / (total + 0.1 * (len(words) + 1))
            base += math.log10(alone)
            known = words[before]
            score += math.log10(share * pairs[before, word] / known + (1 - share) * alone if known else alone)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in words for w in text), total)
        assert row.base_score == pytest.approx(base) and abs(row.score - score) <= len(text) / LOG_STEPS
    assert language_model.score(documents.limit(0)).count() == 0
