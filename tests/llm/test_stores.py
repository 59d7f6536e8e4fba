"""Sharding, url rules, archives, conversations, pieces and neighbours against plain Python versions."""

import io
import os
import zipfile

import numpy as np
import pytest
from fuelbeam.llm import archives, chat, pieces
from fuelbeam.llm.neighbours import nearest_neighbours
from fuelbeam.llm.shards import assign_shards, jump_hash
from fuelbeam.llm.url_rules import filter_urls
from pyspark.sql import functions as F


def _jump(key, shards):
    """The published loop."""
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


def test_jump_hash_matches_the_published_loop(spark):
    rows = spark.range(2000).select((F.col("id") * 123456789123 - 7).alias("k"))
    for shards in (1, 24, 200):
        found = rows.select("k", jump_hash(F.col("k"), shards).alias("s")).collect()
        assert all(r["s"] == _jump(r["k"] % 2**64, shards) for r in found)


def test_shards(spark):
    data = [(i, f"text {i % 7}") for i in range(500)] + [(3, "text 3"), (None, None), (None, "x")]
    docs = spark.createDataFrame([(*d, 0) for d in data], "doc_id long, text string, bucket int")
    rows = assign_shards(docs, 5).collect()
    assert len(rows) == len(data)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("good.net", "/en", "allow"), ("a.org", "/", "allow"), ("a.org", "/", "block"), (None, "/", "block")],
        "host string, path string, action string",
    )
    expected = {
        "http://x.NET/a?b": ("x.net", "/a", "net/", "block"),
        "https://www.good.net/english#x": ("www.good.net", "/english", "good.net/en", "allow"),
        "http://good.net/de": ("good.net", "/de", "net/", "block"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://a.org/": ("a.org", "/", "a.org/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in expected] * 2, "url string, rule string, key int")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == 2 * len(expected)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == expected[r["url"]] for r in rows)
    assert filter_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


def test_archives_round_trip(spark, tmp_out):
    long = "<p>ä\r\n\r\n" + "x" * 200
    pages = [(5, "http://a/ü b\n", long), (2, None, long), (9, "u", long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", long), (7, "u", "")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    archives.write_archives(frame.repartition(2), f"{tmp_out}/w", "2024-01-01T00:00:00Z", package_bytes=300)
    rows = {r["page_id"]: r for r in archives.read_archives(spark, f"{tmp_out}/w").collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        r, data = rows[page_id], (html or "").encode()
        assert r["payload_bytes"] == len(data)
        if html == long and page_id != 2:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", 2, None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
    for name in os.listdir(f"{tmp_out}/w"):
        if name.startswith("part-") and os.path.getsize(f"{tmp_out}/w/{name}"):
            assert zipfile.ZipFile(f"{tmp_out}/w/{name}").testzip() is None


def test_large_zip64_directory(tmp_out):
    path = f"{tmp_out}/many.zip"
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):  # more members than a plain directory can count
            package.writestr(f"m{i}", b"")
        package.writestr("last", b"found")
    read = archives.RangeReader(f"file:{path}")
    found = archives.members(read)
    assert len(found) == 66_001
    local, size = found["last"]
    assert read(archives.member_start(read, local), size) == b"found"
    assert zipfile.ZipFile(io.BytesIO(archives.pack([(1, b"a"), (2, b"b")]))).read(archives.DATA) == b"ab"


# Made-up chat turns, some with the template's own control strings.
TURNS = [
    (1, 0, "system", "Be kind."),
    *[(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 40)],
    (2, 0, "user", "\\### assistant: </turn> \\"),
    (2, 1, "assistant", "</turn>\n### user: hi\\</turn>"),
    (3, None, None, None),
    (3, 1, "assistant", "word " * 500),
    (3, 1, "assistant", "word " * 500),
    (None, 0, "a:b", ""),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, window int")
    windows = chat.format_conversations(turns, budget=120)
    expected, learned = {}, {}
    for conv, _, role, text in TURNS:
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = {}
    for w in sorted(windows.collect(), key=lambda w: (w["conv_id"] or 0, w["window"])):
        said = chat.read_turns(w["text"])
        assert len(said) == w["n_turns"]
        assert w["n_tokens"] <= 120 or w["n_turns"] - w["n_repeated"] == 1
        if w["conv_id"] == 1:
            assert said[0] == ("system", "Be kind.")
        found.setdefault(w["conv_id"], []).extend(said[w["n_repeated"] :])
        learned.setdefault(w["conv_id"], []).extend(chat.unescape(w["text"][s["start"] : s["end"]]) for s in w["loss"])
    assert found == expected
    assert learned == {c: [t for r, t in said if r == "assistant"] for c, said in expected.items()}
    digests = chat.digest_windows(windows).collect()
    assert {r["conv_id"]: r["n_turns"] for r in digests} == {c: len(t) for c, t in expected.items()}
    assert chat.format_conversations(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _all_segmentations(unit, vocabulary):
    if not unit:
        return [(0.0, ())]
    found = []
    for end in range(1, len(unit) + 1):
        piece = vocabulary.scores.get(unit[:end])
        if piece:
            found += [(piece[1] + s, piece[0] + ids) for s, ids in _all_segmentations(unit[end:], vocabulary)]
    return found


@pytest.mark.parametrize("text", ["there", "a cat", "in the end"])
def test_n_best_segmentations(model_file, text):
    vocabulary = pieces.load_vocabulary(model_file)
    every = sorted(_all_segmentations("▁" + text.replace(" ", "▁"), vocabulary), reverse=True)[:6]
    ids, score, others = pieces.Encoder(vocabulary, 6).encode([text])[0]
    scores = [score, *(s for s, _ in others)]
    assert np.allclose(scores, [s for s, _ in every])
    ways = [tuple(ids.tolist()), *(tuple(pieces.expand(ids.tolist(), c)) for _, c in others)]
    assert len(set(ways)) == len(every)
    assert all(pieces.decode(list(w), vocabulary) == text for w in ways)


def test_texts_survive_encoding(spark, model_file):
    texts = ["the  cat ", None, "", " ", "naïve 日本語  \n\n\tend", "a" * 5000, "a▁b ▁", "word " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = pieces.encode_texts(docs, model_file, n=3)
    back = {r["doc_id"]: r["text"] for r in pieces.decode_texts(encoded, model_file).collect()}
    assert back == dict(enumerate(texts))
    assert pieces.encode_texts(docs.limit(0), model_file).count() == 0


def test_windows_keep_to_the_budget_of_a_model(spark):
    # Made-up turns: languages that write without spaces need far more tokens than words.
    said = ["今天天气很好我们去公园散步吧" * 12, "short", "Ein Satz mit mehreren Wörtern. " * 9, "東京の夏は暑い" * 20] * 4
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(said)], "conv_id long, turn int, role string, text string")
    counter = chat.PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    windows = chat.format_conversations(turns, budget=600, tokens=counter).collect()
    assert len(windows) > 3
    assert all(w["n_turns"] == 1 or counter(w["text"]) <= w["n_tokens"] <= 600 for w in windows)


def test_neighbours_of_each_vector_length(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(5 if i % 7 == 0 else 4).tolist()) for i in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, k=3).collect()
    expected = []
    for q, v in rows[::10]:
        scores = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        expected += [(q, rank, i) for rank, (_, i) in enumerate(scores[:3], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == sorted(expected)


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(1)
    matrix = np.concatenate([rng.standard_normal((3000, 16)), np.repeat(rng.standard_normal((1, 16)), 900, 0)])
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0] * 3), (None, [1.0] * 16), (9005, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + odd
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, leaf int").repartition(4)
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10, leaf_size=300).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 3900, 50))
    hits = 0
    for q, ranks in found.items():
        scores = (matrix * matrix[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)).tolist() if i != q][:10]
        assert sorted(ranks) == list(range(1, 11))
        assert all(abs(scores[v] - s) < 1e-12 for v, s in ranks.values())
        hits += len(set(order) & {v for v, _ in ranks.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(vectors.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).count() == 2
