"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import itertools
import math
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination,
    language,
    near_texts,
    neighbours,
    packing,
    pii,
    queries,
    repeats,
    simple8b,
    token_counts,
    token_files,
    toxicity,
)
from blotter.llm.encoding import WordIds
from blotter.llm.hilbert import hilbert_keys
from blotter.session import new_scratch_path

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the tests: copies, near copies, nulls, empty and long texts.
BASE = " ".join(f"word{i * 7919 % 1000}" for i in range(300))
TEXTS = [
    BASE, BASE, BASE.replace("word14 ", "other "), None, "", "a", "a b", "the same line", "the same line",
    "x " * 3000, BASE[:900] + " and more", " lead\n\nand  gaps ", "é ñ ß 日本", None,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "doc", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, part int")


@pytest.fixture(scope="module")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


STORES: dict = {}


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aé Z'st\n\t.,12 ß日\0"), max_size=30))
def test_word_ids_equal_the_tokenizer(text):
    for path in (BYTE_LEVEL, WORD_LEVEL):
        ids = STORES[path] = STORES.get(path) or WordIds(path)
        assert ids.encode(text) == ids.whole(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400))
def test_simple8b_round_trip(values):
    ids = np.array(values, np.uint64)
    words, offsets = simple8b.encode(ids)
    assert (simple8b.decode(words, offsets, len(ids)) == ids).all()
    for block in range(len(offsets)):
        own = ids[block * simple8b.BLOCK :][: simple8b.BLOCK]
        assert (simple8b.decode_block(words, offsets, len(ids), block) == own).all()


def test_hilbert_neighbours_touch():
    for dimensions, bits in ((2, 4), (3, 3)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_lays_every_id_once(docs, empty):
    pieces = packing.pack_documents(docs, BYTE_LEVEL, end_id=1, length=64).collect()
    ids, found, places = WordIds(BYTE_LEVEL), {}, []
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found.get(piece.doc_id, b"")) // 4 and piece.length == len(piece.ids) // 4
        found[piece.doc_id] = found.get(piece.doc_id, b"") + bytes(piece.ids)
        places += range(piece.sequence_id * 64 + piece.offset, piece.sequence_id * 64 + piece.offset + piece.length)
    assert sorted(places) == list(range(len(places)))
    assert found == {i: ids.whole(text or "") + b"\1\0\0\0" for i, text in enumerate(TEXTS)}
    assert packing.pack_documents(empty, BYTE_LEVEL, end_id=1).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    path, ids, start = new_scratch_path(spark, "test"), WordIds(WORD_LEVEL), 0
    token_files.write_token_files(docs, path, WORD_LEVEL, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        assert row.start == start and bytes(row.ids) == ids.whole(text or "") + b"\2\0\0\0"
        start += len(row.ids) // 4
    path = new_scratch_path(spark, "test")
    token_files.write_token_files(empty, path, WORD_LEVEL, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def near_groups(texts, size, percent):
    """Set size and smallest linked id of each text, from all pairs."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if x == high else x for x in group]
    return {i: (len(own), group[i]) for i, own in enumerate(sets)}


def test_near_texts_equal_brute_force(docs, empty):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_texts.near_text_groups(docs).collect()}
    assert found == near_groups(TEXTS, 3, 90)
    assert near_texts.near_text_groups(empty).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_texts_with_common_passages_equal_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_texts, "BLOCK_SETS", 4)
    # Made-up texts: chains of edited, cut and lengthened copies that share passages with unrelated texts.
    rng = np.random.default_rng(5)
    passages = [[f"p{k}w{i}" for i in range(60)] for k in range(3)]
    texts = []
    for family in range(25):
        words = [f"w{x}" for x in rng.integers(0, 3000, rng.integers(3, 150))] + passages[family % 3]
        for _ in range(6):
            texts.append(" ".join(words))
            words = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 5)):
                words[at] = f"e{rng.integers(1000)}"
            words = words[rng.integers(0, 6) :] + [f"n{x}" for x in rng.integers(0, 99, rng.integers(0, 6))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_texts.near_text_groups(frame, size, percent).collect()}
    assert found == near_groups(texts, size, percent)


def test_links_of_a_block_do_not_depend_on_row_order():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.append(np.delete(base, rng.integers(0, 100, 2)), rng.integers(200, 300, 2).astype(np.uint64))) for _ in range(30)]
    rows = [{"doc_id": i, "near": False, "shingles": own.tobytes(), "asks": asks} for i, own in enumerate(sets) for asks in (False, True)]
    found = set()
    for _ in range(5):
        rng.shuffle(rows)
        found.add(str(near_texts._search(pa.Table.from_pylist(rows), 80)))
    assert len(found) == 1


@pytest.mark.parametrize("rest", [1, 600, 999])
def test_block_pairs_are_bounded_and_meet_once(spark, monkeypatch, rest):
    monkeypatch.setattr(near_texts, "BLOCK_SETS", 100)
    members = spark.range(1000).selectExpr(
        "0L AS cluster", "id AS doc_id", f"id >= {rest} AS near", "X'00' AS shingles", "1000L AS size", f"{rest}L AS rest"
    )
    pairs: dict = {}
    for row in near_texts._block_pairs(members).collect():
        pairs.setdefault((row.first, row.second), []).append(row)
    assert max(map(len, pairs.values())) < 300
    met = np.zeros((1000, 1000), int)
    for rows in pairs.values():
        met[np.ix_([row.doc_id for row in rows if row.asks], [row.doc_id for row in rows if row.answers])] += 1
    assert met.max() == 1 and (met | met.T)[:rest].all() and not met[rest:].any()


def test_repeats_equal_brute_force(docs, empty):
    data = [(text or "").encode() for text in TEXTS]
    length, counts = 50, {}
    for text in data:
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] = counts.get(text[i : i + length], 0) + 1
    for row in repeats.remove_repeats(docs, length).collect():
        text = data[row.doc_id]
        gone = {k for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for k in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {k for span in row.removed for k in range(span.start, span.end)} == gone
    assert repeats.remove_repeats(empty, length).count() == 0


def repeated_bytes(texts: list[bytes], length: int) -> list[set[int]]:
    """For each text, the places covered by a string that also starts elsewhere."""
    counts: dict = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] = counts.get(text[i : i + length], 0) + 1
    return [{k for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for k in range(i, i + length)} for text in texts]


@pytest.mark.parametrize("most", [4000, 1])
def test_repeats_of_periodic_texts_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", most)
    rng = np.random.default_rng(11)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8))
    base, unit = letters(300), letters(37)
    # Made-up texts: runs of one letter, periods of two and 37 bytes, alone, between other text, and once just too short.
    texts = [b"x" * 50, b"x" * 51 + base[:60], b"y" * 3000, letters(40) + b"ab" * 700 + letters(90), unit * 2 + unit[:12], unit * 40, base, letters(9) + base[100:190], b"z" * 50]
    frame = spark.createDataFrame([(i, text.decode()) for i, text in enumerate(texts)], "doc_id long, text string")
    expected = repeated_bytes(texts, 50)
    for row in repeats.remove_repeats(frame, 50).collect():
        assert {k for span in row.removed for k in range(span.start, span.end)} == expected[row.doc_id], row.doc_id


def test_a_long_run_of_one_letter_is_one_repeat(spark):
    frame = spark.createDataFrame([(1, 10_000_000)], "doc_id long, n int").select("doc_id", F.expr("repeat('x', n)").alias("text"))
    row = repeats.remove_repeats(frame).select("n_bytes", "removed", F.length("kept").alias("left")).first()
    assert (row.n_bytes, [tuple(span) for span in row.removed], row.left) == (10_000_000, [(0, 10_000_000)], 0)


def test_strings_counted_one_by_one_agree(docs, monkeypatch):
    usual = {row.doc_id: bytes(row.kept) for row in repeats.remove_repeats(docs, 50).collect()}
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", 1)
    assert {row.doc_id: bytes(row.kept) for row in repeats.remove_repeats(docs, 50).collect()} == usual


def test_personal_data_positions_and_masks(spark, empty):
    # Made-up addresses and numbers.
    texts = {
        "é mail a@b.c_x@y.z": ["email:7:12", "email:12:18"],
        "4111-1111-1111-1111 or 4111-1111-1111-1112": ["card:0:19"],
        "1.2.3.999 1.2.3.4": ["ip:10:17"],
        "call +1 (555) 010-9999.": ["phone:5:22"],
        "IBAN DE89 3704 0044 0532 0130 00": ["iban:5:32"],
        "9" * 20000: [],
        "": [],
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None])], "id int, text string")
    found = {row.text: [f"{s.kind}:{s.start}:{s.end}" for s in row.spans] for row in pii.find_personal_data(rows).collect()}
    assert found == {**texts, None: []}
    masked = {row.id: row.text for row in pii.mask_personal_data(rows).collect()}
    assert masked[0] == "é mail <email><email>" and masked[2] == "1.2.3.999 <ip>" and masked[7] is None
    assert pii.mask_personal_data(empty).count() == 0


def test_personal_data_in_very_many_places(spark):
    # Made-up addresses, 100,000 in one text; the table has a column named like one that masking could use.
    frame = spark.range(1).selectExpr("'kept' AS _spans", "repeat('é a@b.co ', cast(id AS int) + 100000) AS text")
    spans = pii.find_personal_data(frame).select("spans.start", "spans.end").first()
    assert spans.start == [*range(2, 900_000, 9)] and spans.end == [*range(8, 900_000, 9)]
    masked = pii.mask_personal_data(frame).first()
    assert masked.text == "é <email> " * 100_000 and masked["_spans"] == "kept"


def test_personal_data_equals_plain_matching(spark):
    """The basic kinds against Python's own matching, on made-up text of digits, signs and addresses."""

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    size = lambda found: len(re.sub("[^0-9]", "", found))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= size(found) <= 19 and luhn(re.sub("[^0-9]", "", found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= size(found) <= 15),
    }
    rng = np.random.default_rng(9)
    parts = ["4111 1111 1111 1111", "1.2.3.4", "+1 (555) 0100", "a.b@c.de", " ", "-", ".", "é", "@", "+", *"0123456789", "x"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(2000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in pii.find_personal_data(frame).collect():
        expected = [(k, m.start(), m.end()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, row.text) if good(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in kinds] == expected


def test_disguised_words_are_restored_and_scored(spark):
    # Invented labelled texts; "grumbold" stands for an insult.
    plain = "the quick brown fox jumps over the lazy dog while rain falls on green hills "
    rows = [(i, plain * 2 + ("you grumbold " if i % 3 == 0 else "you friend ") + plain, int(i % 3 == 0)) for i in range(60)]
    odd = [(100, plain + "gr0mb0ld"), (101, plain + "g r u m b o l d"), (102, plain + "grummmbold"), (103, plain), (104, ""), (105, None)]
    docs = spark.createDataFrame([row[:2] for row in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, labels).collect()}
    assert min(scores[i] for i in (0, 3, 101, 102)) > 0.7 > max(scores[i] for i in (1, 103, 104, 105))
    assert {row.score for row in toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_insults_beside_signs_short_ones_and_doubled_letters(spark):
    # Invented labelled texts; "grumbold" and "gug" stand for insults.
    plain = "the quick brown fox jumps over the lazy dog while rain falls on green hills "
    words = {0: "you grumbold ", 1: "you gug ", 2: "you friend ", 3: "you guest "}
    rows = [(i, plain * 2 + words[i % 4] + plain, int(i % 4 < 2)) for i in range(80)]
    toxic = ["hello,grumbold", "well...grumbold!", "so\tgrumbold", "grummbold", "hello,gug", "a gug."]
    clean = ["hello,friend", "well...guest", "gugs", "great", "hello, 12,50"]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(100 + i, plain + own) for i, own in enumerate(toxic + clean)], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, labels).collect()}
    assert min(scores[100 + i] for i in range(len(toxic))) > 0.7 > max(scores[100 + i] for i in range(len(toxic), len(toxic + clean)))


def test_lexicon_is_learned_without_gathering_the_texts(spark):
    # Invented labelled texts of thousands of words that occur nowhere else; "grumbold" stands for an insult.
    letters = str.maketrans("0123456789", "abcdefghij")
    text = lambda i: " ".join(f"word{i * 3000 + k:07d}".translate(letters) for k in range(3000))
    docs = spark.createDataFrame([(i, text(i) + (" grumbold" if i % 2 else "")) for i in range(40)], "doc_id long, text string")
    labels = spark.range(40).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    tracemalloc.start()
    scores = toxicity.score_toxicity(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    assert {row.doc_id for row in scores.where("score > 0.7").collect()} == set(range(1, 40, 2))


def test_toxicity_of_held_out_texts(spark, data_root):
    found = queries.score_toxicity(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    rows = found.where("held_out").collect()
    toxic, clean = ([row.predicted for row in rows if row.toxic == kind] for kind in (1, 0))
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.identify_language(docs.where("doc_id % 4 = 0"), docs.where("doc_id % 4 != 0")).join(docs, "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "doc_id long, text string")
    assert {row.lang_pred for row in language.identify_language(odd, docs).collect()} == {"und"}
    assert {row.lang_pred for row in language.identify_language(odd, docs.where("doc_id < 0")).collect()} == {"und"}


def test_leaks_whole_and_edited(spark, empty):
    item = "seven small boats crossed the cold grey lake before the second bell rang at noon"
    edited = item.replace("cold ", "").replace("second", "third")
    texts = [f"some text first. {item}! then more", f"other words {edited} follow", "the cold grey morning at noon", "", None, item]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {row.doc_id: row.score for row in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {0, 1, 5} and found[0] == found[5] == 1.0 and found[1] < 1
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.where("item_id < 0")).count() == 0


def test_leaks_of_items_without_their_first_words(spark):
    item = "seven small boats crossed the cold grey lake before the second bell rang at noon"
    docs = spark.createDataFrame([(k, item.split(" ", k)[k] + " and more") for k in range(1, 5)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {row.doc_id: (row.score, row.start, row.end) for row in decontamination.find_leaks(docs, items).collect()}
    assert found == {k: ((15 - k) / 15, 0, 15 - k) for k in range(1, 5)}


def test_leaks_of_repeated_items_and_shared_ids(spark):
    first, second = "seven small boats crossed the cold grey lake", "nobody had wound the old kitchen clock since spring"
    docs = spark.createDataFrame([(0, first), (1, second), (2, f"{second} and {first}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, first)] * 3 + [(1, second), (2, second), (2, second)], "item_id long, text string")
    found = sorted((row.doc_id, row.item_id, row.score) for row in decontamination.find_leaks(docs, items).collect())
    assert found == [(0, 1, 1.0), (1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 1.0)]


def test_token_counts_equal_plain_dynamic_programming(docs):
    scores = token_counts.piece_scores(PIECES)

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * token_counts.UNKNOWN_BYTE, best[end - 1][1] + size)]
            ways += [(best[a][0] + scores[word[a:end]], best[a][1] + 1) for a in range(end) if word[a:end] in scores]
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    for row in token_counts.count_tokens(docs, PIECES).collect():
        words = [word for word in re.split("[ \n]", TEXTS[row.doc_id] or "") if word]
        assert (row.n_words, row.n_tokens) == (len(words), sum(plain("▁" + word) for word in words))


def test_nearest_vectors_recall_and_ties(spark):
    points = np.random.default_rng(3).standard_normal((1500, 16))
    points[100:400] = points[100]  # a very common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [math.nan] * 16), (9003, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for row in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query, own in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        hits += len({*own} & {*[i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]})
    assert len(found) == 15 and hits >= 0.9 * 150
    assert found[100] == [*range(101, 111)]
    assert neighbours.nearest_vectors(vectors.where("vec_id < 0"), vectors).count() == 0


def test_nearest_vectors_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 20)  # 1024 lists
    points = np.random.default_rng(5).standard_normal((12_000, 32))
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": pa.array(points.tolist(), pa.list_(pa.float64()))})
    vectors = spark.createDataFrame(table)
    found: dict = {}
    for row in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 200 = 0")).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = sum(len(own & {*np.argsort(((points - points[query]) ** 2).sum(axis=1))[1:11].tolist()}) for query, own in found.items())
    assert len(found) == 60 and hits >= 0.9 * 600
