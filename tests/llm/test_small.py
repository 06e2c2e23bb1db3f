"""Training-data operators on rows that the tests make up, against plain versions."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vaultwerk.llm import language, minhash, mixing, packing, quality, reputation, spotsigs, stages, suffixtree, tokenfile, topk
from vaultwerk.llm.components import connected_components
from vaultwerk.session import scratch_path

# Made-up texts: nulls, blanks, repeats, symbols, other scripts and a very long one.
ODD = [None, "", " \n\t ", "!!! ???", "one", "one", "Ünïcode 漢字 text\x00here", "a  b   c \n d ", "word " * 30_000, "1 2 3"]


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts, null ids and columns named like those that operators add."""
    rng = random.Random(3)
    rows = [(i, t, "en", None if i % 2 else "s", "x") for i, t in enumerate(ODD)]
    rows += [(100 + i, words(rng, 60, "aeiou" if i % 2 else "klmnp"), "vo" if i % 2 else "ko", f"s{i % 3}", "y") for i in range(60)]
    rows += [(None, "no id at all", None, "s1", "z"), rows[-1]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").coalesce(2).checkpoint()


def test_classes_that_share_a_long_passage(spark):
    """Texts around one passage fall into several classes, and no link between those is lost."""
    rng = random.Random(5)
    passage = words(rng, 100)
    texts = [f"{passage} {words(rng, own)}" for own in [*range(0, 60, 2), *range(1, 12)]]
    first, second = words(rng, 20), words(rng, 20)
    texts += [f"{passage} {first} {second}", f"{passage} {first} {words(rng, 20)}", f"{first} {second} {passage}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = minhash.shingle_weights(df, "text")
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    alike = minhash.similarity(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]), weights)
    label = list(range(len(texts)))
    for (a, b), value in zip(pairs, alike):
        if value >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    assert {r.id: r.class_id for r in minhash.near_duplicates(df, "doc_id", "text").collect()} == dict(enumerate(label))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [words(rng, 120) for _ in range(30)]
    for base in texts[:10]:
        for edits in (0, 1, 2, 30):
            copy = base.split()
            for at in rng.sample(range(120), edits):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    texts += ["", None, "same words", "Same  words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.class_id for r in minhash.near_duplicates(df, "doc_id", "text").collect()}
    shingles = []
    for t in texts:
        w = (t or "").lower().split()
        shingles.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    own = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            union = len(shingles[a] | shingles[b])
            if not union or len(shingles[a] & shingles[b]) / union >= 0.8:
                low, high = sorted((own[a], own[b]))
                own = [low if x == high else x for x in own]
    assert found == dict(enumerate(own))


def test_weighted_similarity_counts_occurrences():
    ones = np.ones(minhash.CELLS, np.float32)
    left, right = pa.array(["a b c d e a b c d e", "x", ""]), pa.array(["a b c d e", "y", ""])
    assert minhash.similarity(left, right, ones).round(3).tolist() == [round(1 / 6, 3), 0.0, 1.0]


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.class_id for r in found} == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 52: 50}


def test_token_file_round_trip(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    path = scratch_path(spark, "test-tokens")
    tokenfile.write_tokens(rows, "doc_id", "text", definition, 0, path)
    start = 0
    found = {r.id: r for r in tokenfile.read_digests(spark, path).collect()}
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in rows.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found


def test_packed_ids_of_every_width():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1, 7], np.uint32)
    starts = np.array([0, 3, 3, 8])
    control, _, data, _ = tokenfile.pack_ids(ranks, starts)
    assert tokenfile.unpack_ids(control, data, np.diff(starts)).tolist() == ranks.tolist()


def test_urls_and_rules(spark):
    urls = [None, "no url", "HTTP://A.Example.NET/en/x?q#f", "x://example.com/de/", "x://notexample.com/de/", "x://b.org", "x://bad.org/p://q"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 40 + [("b.org", 0)] * 40 + [("c.org", None)], "host string, bad int")
    rules = [reputation.Rule("net", "/", "block"), reputation.Rule("example.net", "/en/", "allow"), reputation.Rule("example.com", "/de/", "block")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("notexample.com", "/de/", None, "allow"),
        5: ("b.org", "", None, "allow"), 6: ("bad.org", "/p://q", None, "block"),
    }


def test_suffix_tree_learns_what_follows(spark):
    rng = random.Random(5)
    after = {"red": "apple", "blue": "berry"}
    texts = [" ".join(f"{c} {after[c]}" for c in rng.choices(list(after), k=30)) for _ in range(80)] + [None, "", "unseen words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r for r in suffixtree.score_texts(df, "doc_id", "text", F.col("doc_id") % 10 == 0).collect()}
    learned = [t for i, t in enumerate(texts) if i % 10]
    counts = {}
    for t in learned:
        for w in [*(t or "").split(), None]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t in enumerate(texts):
        tokens = [*(t or "").split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert abs(row.base_score - base) < 1e-6
    assert found[10].score > found[10].base_score + 10


def test_suffix_tree_uses_rare_and_long_contexts(spark):
    """A passage that only two texts share is predicted far better than by its words, in a large corpus too."""
    rng = random.Random(6)
    pool = [words(rng, 1) for _ in range(400)]
    texts = [" ".join(rng.choices(pool, k=500)) for _ in range(400)]
    passage = " ".join(rng.choices(pool, k=60))
    # Made-up turns: only the word four places back tells which way follows.
    turns = [f"{side} x y then {way}" for side, way in (("left", "up"), ("right", "down"))]
    texts += [passage] * 3 + [" ".join(turns[i % 2] for i in rng.choices(range(2), k=20)) for _ in range(20)] + turns
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    held_out = F.col("doc_id").isin(402, len(texts) - 2, len(texts) - 1)
    found = {r.id: r for r in suffixtree.score_texts(df, "doc_id", "text", held_out).collect()}
    assert found[402].score > found[402].base_score + 60
    for i in (len(texts) - 2, len(texts) - 1):
        assert found[i].score > found[i].base_score + 4


def test_suffix_tree_equals_plain_version(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a b c", "b c a d", "a c", "d d", f"w{rng.randrange(60)}"]) for _ in range(30)) for _ in range(50)]
    tokens = [[*t.split(), None] for t in texts]
    learned = tokens[10:]
    counts = {}
    for t in learned:
        for i in range(len(t)):
            for k in range(1, 6):
                if i + k <= len(t):
                    counts[tuple(t[i : i + k])] = counts.get(tuple(t[i : i + k]), 0) + 1
    total, distinct = sum(map(len, learned)), sum(len(run) == 1 for run in counts)

    def chance(past, word, states):
        """By the suffixes of the past that are states; by all that occur twice where none are given."""
        value = (counts.get((word,), 0) + 0.1) / (total + 0.1 * (distinct + 1))
        for k in range(1, len(past) + 1):
            context = tuple(past[-k:])
            often = counts.get(context, 0)
            if often >= 2 and (k == 1 or often < counts[context[1:]]) and (states is None or context in states):
                value = (counts.get((*context, word), 0) + suffixtree.PRIOR * value) / (often + suffixtree.PRIOR)
        return value

    gains = {}
    for run, n in counts.items():
        if len(run) > 1:
            gains[run[:-1]] = gains.get(run[:-1], 0) + n * np.log(chance(run[:-1], run[-1], None) / chance(run[1:-1], run[-1], None))
    states = {context for context, gain in gains.items() if gain >= suffixtree.MIN_GAIN}
    assert {len(context) for context in states} >= {1, 2}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.id: r.score for r in suffixtree.score_texts(df, "doc_id", "text", F.col("doc_id") < 10).collect()}
    for i, t in enumerate(tokens):
        assert found[i] == pytest.approx(sum(np.log10(chance(t[max(0, j - 4) : j], t[j], states)) for j in range(len(t))))


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(7)
    # Made-up labels: texts of symbols are bad, plain ones good.
    rows = [(i, words(rng, 50, "aeiou" if i % 3 else "klmnp") if i % 2 else words(rng, 50, "#%&ab"), i % 2, "vo" if i % 3 else "ko") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text string, good int, lang string")
    described = quality.describe(df, "id", "text").join(df.select("id", "good"), "id")
    model = quality.fit(described.filter("id < 200"), F.col("good"), F.col("id"))
    scores = {r.id: r.score for r in quality.score(described.filter("id >= 200"), model).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in scores) >= 95
    plain = df.filter("good = 1")
    learned = language.learn(plain.filter("id < 200"), "text", "lang")
    found = plain.filter("id >= 200").select("lang", language.language_mixture(F.col("text"), learned)["lang_pred"].alias("p")).collect()
    assert all(r.lang == r.p for r in found)
    mixed = spark.createDataFrame([(words(rng, 60, "aeiou") + " " + words(rng, 40, "klmnp"),)], "text string")
    row = mixed.select(language.language_mixture(F.col("text"), learned).alias("m")).first().m
    assert row.languages == ["vo", "ko"] and 0.4 < row.score < 0.8


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (700, 20)).astype(np.float32))]
    rows += [(1000 + i, rows[50][1]) for i in range(20)] + [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [0.5])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>").repartition(3)
    found = {}
    for r in topk.top_products(df, "vec_id", "v", F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    good = {i: np.pad(np.floor(256 * np.array(v, float)), (0, 20 - len(v))) for i, v in rows if i not in (2000, 2001, 2002)}
    for q in [i for i in good if i % 50 == 0]:
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        assert [found[q][k] for k in range(1, 6)] == [(i, -s) for s, i in best]


def test_targets_equal_repeated_resharing(spark):
    sizes = {None: 50, "a": 900, "b": 10, "c": 0, "d": 500, "é": 40}
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in free)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 2 * sizes[s]}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert found == pytest.approx(target)


def test_packing_keeps_every_word_once_and_apart(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 5, 40, 90, 350]), rng.choice(["hot", "hot", "a", "b", None]), f"c{i % 40}") for i in range(800)]
    df = spark.createDataFrame(rows, "id long, size long, source string, cluster string")
    placed = packing.pack(df, "id", F.col("size"), F.col("source"), F.col("cluster"), capacity=100).collect()
    by_id, by_bin = {}, {}
    for r in placed:
        by_id.setdefault(r.id, []).append(r)
        if r.words:
            by_bin.setdefault(r.bin, []).append(r)
    for i, size, _, _ in rows:
        parts = sorted(by_id[i], key=lambda r: r.start)
        assert sum(r.words for r in parts) == size and all(a.start + a.words == b.start for a, b in zip(parts, parts[1:]))
    for held in by_bin.values():
        held.sort(key=lambda r: r.bin_offset)
        assert held[0].bin_offset == 0 and held[-1].bin_offset + held[-1].words <= 100
        assert all(a.bin_offset + a.words == b.bin_offset for a, b in zip(held, held[1:]))
        for column in (2, 3):
            assert len({rows[r.id][column] for r in held}) == len(held)


def test_fingerprints_of_edited_texts(spark, docs):
    rows = sorted({(r.doc_id, r.text or "") for r in docs.filter("doc_id is not null").collect()})
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r for r in spotsigs.edited_fingerprints(df, "doc_id", "text").collect()}
    assert len(found) == len(rows)
    prints = {}
    import hashlib

    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        edited = text[: len(text) - k] + following[:k]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = (set(x.split(" ")) for x in (row.fingerprint, row.edited_fingerprint))
        alike = len(a & b) / len(a | b)
        assert abs(row.near_edited - alike) < 1e-9 or row.near_edited == 0 and alike < spotsigs.LEAST
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint


def test_short_edited_texts_are_partly_alike(spark):
    """A replaced quarter shows in the fingerprint of a short text, and the rest still matches."""
    rng = random.Random(9)
    rows = [(i, words(rng, rng.randint(4, 12))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = spotsigs.edited_fingerprints(df, "doc_id", "text").collect()
    assert len(found) == 300 and all(0 < r.near_edited < 1 for r in found)


def test_stages_take_odd_and_empty_tables(spark, docs, tmp_path):
    labels = docs.filter("doc_id is not null").select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    keep = [stages.keep_good_quality, stages.keep_known_language, stages.drop_near_duplicates, stages.mix_to_weights]
    for table in (docs, docs.limit(0)):
        for stage in keep:
            out = stage(spark, table, str(tmp_path))
            assert out.columns == docs.columns
            rows = {str(r) for r in out.collect()}
            assert rows <= {str(r) for r in table.collect()}
        placed = stages.pack_sequences(spark, table, str(tmp_path))
        assert placed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
