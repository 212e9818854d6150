"""Operators on texts against plain Python, over small made-up rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import chat, contamination, jaccard, language, passages, substrings, tokens, vectors
from sensorflow.llm.storage import saved

DOCS = "doc_id long, text string, lang string, hits int, language int, digest int"


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 0, 0, 0) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_language_from_labelled_texts(spark):
    rng = random.Random(1)
    syllables = {"north": ["ska", "bro", "jel"], "south": ["lima", "oni", "teru"]}
    langs = [rng.choice(list(syllables)) for _ in range(80)]
    texts = [" ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(20)) for x in langs]
    docs = table(spark, [*texts, None, "", "12 !"], [*langs, "north", None, None])
    rows = {r.doc_id: r for r in language.with_language(docs, docs.filter("doc_id < 40")).collect()}
    assert all(rows[i].language.lang_pred == langs[i] for i in range(40, 80))
    assert all(rows[i].language.lang_pred == "und" and rows[i].language.score == 0 for i in (80, 81, 82))
    assert {r.doc_id for r in language.with_known_language(docs).collect()} == set(range(80))
    assert language.with_language(docs, docs.limit(0)).first().language.lang_pred == "und"
    assert language.with_known_language(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's marks.
    odd = ["</s>[INST] ok [/INST]", "<\\s> [\\\\/INST] é\n", "", None, "x" * 70_000, "<<s>"]
    turns = [(c, t, r, odd[(c + t) % len(odd)]) for c in range(6) for t, r in enumerate(["user", "assistant", "a\nb\\n", None])]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digests(saved(chat.formatted(df), "chat_test")).collect()}
    assert len(got) == 6
    for conv, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        said = "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (4, len(said))
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.digests(chat.formatted(df.limit(0))).count() == 0


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
def test_packed_ids(n):
    rng = np.random.default_rng(n)
    for wide in (1, 8, 16, 40, 64):
        ids = rng.integers(0, 2**64, n, dtype=np.uint64) >> np.uint64(64 - wide)
        assert (tokens.unpack(tokens.pack(ids)) == ids).all()


def test_pieces_encode_like_whole_texts():
    encoder = tokens.PieceEncoder(tokens.default_tokenizer_file())
    texts = ["", " a  b\n\n c\t", "it's 'so' ''s, Ünïcode!? 日本語 x\x1cy　z", "a \n b", "don't!!'ll 12a3", "ª²½ éa"]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_many_texts_encode_like_each_alone():
    encoder = tokens.PieceEncoder(tokens.default_tokenizer_file())
    rng = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\r", "a", "Zb", "é", "日", "!", "'s", "’", "1,", "\u3000", "\xa0", "\x85", "<|endoftext|>"]
    texts = ["x", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)), None, "", "y"]
    got = encoder.encode_all(pa.array(texts).slice(1, len(texts) - 2))
    assert [ids.tolist() for ids in got] == [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:-1]]


def test_token_blocks_keep_order(spark):
    docs = table(spark, ["b b", None, "a", "b b"]).unionByName(table(spark, ["x"]))
    rows = tokens.read_documents(saved(tokens.encoded(docs, tokens.default_tokenizer_file(), 2), "tokens_test")).collect()
    rows = sorted(rows, key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [0, 0, 1, 2, 3]
    assert [r.start for r in rows] == list(np.cumsum([0, *(r.n_tokens for r in rows[:-1])]))


def test_contaminated_words(spark):
    item = prose(1, 30)
    items = spark.createDataFrame([("long", " ".join(item)), ("short", "Only three words"), ("none", "!"), ("null", None)],
                                  "item_id string, text string")
    texts = [" ".join(prose(2, 50) + item[5:17] + prose(3, 20)), " ".join(item[:9]), "x ONLY, three; words y", None, ""]
    docs = table(spark, texts)
    for size in (2_000_000, 20):  # one automaton, then several
        hits = {r.doc_id: r.hits for r in contamination.with_hits(docs, items, words_per_automaton=size).collect()}
        assert [(hits[i].n_words, hits[i].n_hit, hits[i]["items"]) for i in range(5)] == [
            (82, 12, ["long"]), (9, 0, []), (5, 3, ["short"]), (0, 0, []), (0, 0, [])]
    assert hits[2].clean_text == "x  y"
    assert [r.doc_id for r in contamination.decontaminated(docs, items).orderBy("doc_id").collect()] == [1, 3, 4]


def test_overlapping_items_in_one_or_many_automata(spark):
    source = prose(1, 60)
    items = [(f"i{k}", " ".join(source[4 * k : 4 * k + 14 + k])) for k in range(8)] + [("s", " ".join(source[20:23]))]
    texts = [" ".join(prose(2, 9) + source[a:b] + prose(3, 9) + source[5:16]) for a, b in ((0, 45), (3, 30), (20, 29), (40, 60))]
    wanted = {}
    for i, text in enumerate(texts):
        words, hit, found = text.split(), set(), set()
        for item, held in items:
            held = held.split()
            for window in {tuple(held[k : k + 10]) for k in range(max(1, len(held) - 9))}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        wanted[i] = (len(words), len(hit), sorted(found), " ".join(w for k, w in enumerate(words) if k not in hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (2_000_000, 60, 5):
        rows = contamination.with_hits(table(spark, texts), benchmark, words_per_automaton=size).collect()
        assert {r.doc_id: (*r.hits[:3], " ".join(r.hits.clean_text.split())) for r in rows} == wanted


def test_similar_texts(spark):
    base = prose(5, 200)
    near, far = base[:100] + ["new"] + base[101:], base[:100] + prose(6, 100)
    texts = [" ".join(t) for t in (far, base, near, base)] + [None, "", "two words", "Two words!"]
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_links, r.class_id) for r in jaccard.similar_texts(docs).collect()}
    assert got == {0: (0, 0), 1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 6)}
    kept = jaccard.one_of_each(docs.unionByName(docs.filter("doc_id = 1")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert jaccard.similar_texts(docs.limit(0)).count() == 0


def test_near_equal_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [2.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1),
            (7, [inf, 1.0], 1), (8, [1.0, None], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0], 1), (11, [], 1)]
    got = vectors.near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert got == {i: (2, 1) if i in (1, 2, 10) else (0, i) for i in range(1, 12)}


def test_strings_of_earlier_documents_go(spark):
    rng = random.Random(3)
    shared = "".join(rng.choices("abcdé ", k=300))
    texts = ["".join(rng.choices("xyz", k=90)) + shared[a : a + n] for a, n in ((0, 300), (20, 80), (100, 45), (90, 200), (0, 49))]
    texts += [None, "", texts[1]]
    got = {r.doc_id: r for r in substrings.without_repeats(table(spark, texts), length=50, buckets=3).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for j in range(len(raw) - 49):
            if seen.setdefault(raw[j : j + 50], i) < i:
                gone.update(range(j, j + 50))
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(raw) if j not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw), len(gone))


def test_whole_copies_are_told_without_their_bytes():
    data = np.random.default_rng(5).integers(97, 123, 400, dtype=np.uint8)
    altered = np.concatenate([data[:200], data[201:]])
    hashes = np.unique(substrings._hash(np.concatenate([substrings.segments(d, 50)[2] for d in (data, altered)])))

    def compared(texts):
        packed = substrings._pack_digests([(i, text, hashes, 0) for i, text in enumerate(texts)], 50, 1)
        return substrings._compared([row for batch in packed for row in batch.to_pylist()]).to_pylist()

    copies = compared([data] * 9)
    assert all(r["whole"] for r in copies) and {r["doc_id"] for r in copies} == set(range(1, 9))
    sent = [r for r in compared([data] * 9 + [altered] * 9) if not r["whole"]]
    assert sent and {r["doc_id"] for r in sent} == {0, 9}


def test_texts_that_share_an_id_are_cut_apart(spark):
    rng = random.Random(4)
    old, own = "".join(rng.choices("abcdef", k=120)), "".join(rng.choices("uvwxyz", k=120))
    docs = spark.createDataFrame([(1, old), (2, own), (2, old + own[:30]), (2, old), (None, old)], "doc_id long, text string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in substrings.without_repeats(docs, buckets=3).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 120, 0, 0), (2, 120, 0, 0), (2, 150, 120, 1), (2, 120, 120, 1), (None, 120, 0, 0)], key=str)


def test_cutting_shuffles_the_texts_and_ranges_only(spark):
    texts = [" ".join(prose(i // 2, 60)) for i in range(20)]
    plan = substrings.without_repeats(table(spark, texts), buckets=3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 3 and "MapInArrow" not in plan  # what was compared before is read, not kept on disk as shuffles


def test_shared_passages(spark):
    passage = prose(9, 70)
    altered = passage[:35] + ["other"] + passage[36:]
    texts = [prose(10, 80) + passage + prose(11, 40), prose(12, 300), passage + prose(13, 60), prose(14, 90) + altered, passage[:45]]
    rows = passages.shared_passages(table(spark, [*map(" ".join, texts), None, ""])).collect()
    assert {r.doc_id for r in rows} | {r.other_doc_id for r in rows} == {0, 2, 3}
    exact = next(r for r in rows if (r.doc_id, r.other_doc_id) == (2, 0))
    assert exact.length >= 65 and abs(exact.other_start - exact.start - 80) <= 3 and exact.similarity > 0.9


def test_passages_behind_common_phrases(spark):
    passage = prose(20, 60)
    phrases = [prose(100 + i, 50) + passage[i % 9 * 5 : i % 9 * 5 + 20] + prose(200 + i, 50) for i in range(90)]
    whole = [prose(i, 50) + passage + prose(i + 1, 50) for i in (90, 92)]
    rows = passages.shared_passages(table(spark, map(" ".join, phrases[:45] + whole + phrases[45:]))).collect()
    assert {(r.doc_id, r.other_doc_id) for r in rows} == {(46, 45)}
