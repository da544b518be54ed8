"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All documents are invented for the tests, odd ones included: null and empty
texts, texts without letters, very long ones, copies, near copies, repeated
rows and null ids.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackwise.llm import (decontaminate, exact_dedup, language, near_dedup, packing, secrets, sharding, token_scan,
                           token_store, toxicity)
from trackwise.llm.encoder import default_tokenizer
from trackwise.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string"
VOWELS = {"en": "aeiou", "de": "äöüei", "fr": "éèaou"}


def invented_words(rng: random.Random, n: int, lang: str = "en") -> list[str]:
    return ["".join(rng.choice("thnrsldk") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def make_documents() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lang = ["en", "de", "fr"][i % 3]
        words = invented_words(rng, rng.randint(3, 120), lang)
        rows.append((i, " ".join(words).capitalize() + ".", lang, "web"))
    for i in range(60, 90):  # near copies: one word of a long text changed
        base = rows[3 * (i % 4)][1].split() + invented_words(random.Random(i % 4), 200)
        base[i] = "changed" + str(i)
        rows.append((i, " ".join(base), "en", "web"))
    rows += [(100 + i, rows[7][1], "de", "copy") for i in range(25)]
    rows += [(200, None, "en", None), (201, "", None, ""), (202, "12 34 -- !", "en", "web"), (203, "日本 \U0001f600 é", "fr", "x"),
             (204, " ".join(invented_words(rng, 30_000)), "en", "long"), (None, "no id here", "en", "x"),
             (None, "no id here", "en", "x"), (205, "same row", "en", "x"), (205, "same row", "en", "x"),
             (206, "it's <|endoftext|> a 's.'t test,of odd\tblanks İstanbul É", "en", "x")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies(docs, rows):
    got = exact_dedup.mark_copies(docs, filter_words=64).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def runs_of_five(text: str) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies(docs, rows):
    texts = sorted({r[1] or "" for r in rows})
    runs = [runs_of_five(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            label = [label[a] if x == label[b] else x for x in label]
    group = dict(zip(texts, label))
    want = defaultdict(list)
    for r in rows:
        want[group[r[1] or ""]].append(r[0])
    got = near_dedup.mark_near_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter(
        (i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in want.values() for i in ids)
    assert sum(r.kept for r in got) == len(want)


def test_each_component_is_linked_once():
    """A text similar to many others of one component, and to one of another, gets two links."""
    import pyarrow as pa
    runs = lambda *n: np.array(n, np.uint32).tobytes()
    block = pa.table({"id": [1, 2, 3, 4, 5], "component": [1, 1, 3, 4, 5], "probe": [False, False, True, False, False],
                      "runs": [runs(*range(10)), runs(*range(9)), runs(*range(10)), runs(*range(1, 10)), runs(*range(5, 20))]})
    assert near_dedup._link_block(block, 0.8).to_pylist() == [{"a": 3, "b": 1}, {"a": 3, "b": 4}]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    runs = rng.integers(1, 1 << 43, 3000).astype(np.uint64)
    one = runs[:2000]
    two = runs[1000:] | np.uint64(1 << 44)
    registers = near_dedup.sketch(np.concatenate([one, two]), np.ones(4000, int), 2, m=4096)
    assert abs((registers[0] == registers[1]).mean() - 1 / 3) < 0.04


def test_benchmark_overlap(spark, docs, rows):
    rng = random.Random(9)
    items = [(i, " ".join((rows[i][1] or "").split()[:25])) for i in range(0, 30, 3)]
    items += [(50, None), (51, ""), (52, "same row"), (52, rows[7][1]), (None, rows[8][1]), (53, "NO, ID"),
              (54, " ".join(invented_words(rng, 40))), (55, "same row"), (56, "É")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    sizes = {len(w) for w in windows}
    want = Counter()
    for doc_id, text, *_ in rows:
        w = cut(text)
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= ids
        want[doc_id, len(w), len(hit), ",".join(sorted(found)), bool(hit)] += 1
    got = decontaminate.mark_contaminated(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids), r.contaminated) for r in got) == want
    assert sum(r.contaminated for r in got) > 10


def plain_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing(docs, rows):
    got = packing.pack_documents(docs, capacity=512).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = plain_ids(text) + [packing.END_OF_DOCUMENT]
        want.update((doc_id, n, at, len(ids[at:at + 512]), checksum(ids[at:at + 512])) for n, at in enumerate(range(0, len(ids), 512)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512


def test_plan_is_best_fit():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(rng.randint(1, 12))}
        bins: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                room = [b for b in bins if b >= length]
                if room:
                    bins.remove(min(room))
                    bins.append(min(room) - length)
                else:
                    bins.append(40 - length)
        filled, ranks = Counter(), defaultdict(list)
        for length, first, last, each, sequence, offset in packing.plan_sequences(counts, 40):
            for rank in range(first, last + 1):
                ranks[length].append(rank)
                filled[sequence + (rank - first) // each] += length
        assert sorted(40 - n for n in filled.values()) == sorted(bins)
        assert all(sorted(ranks[n]) == list(range(counts[n])) for n in counts)


def test_secrets(spark):
    """The keys and passwords below are random strings, made up for this test."""
    rng = random.Random(4)
    text_of = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    rows = [(i, " ".join(invented_words(rng, 12)) + rng.choice([
        f' Token = "{text_of(40, "0123456789abcdef")}" ', f" card {text_of(16, '0123456789')} ", f" AKIA{text_of(16, 'ABCDEF0123')} ",
        f" api_key:{text_of(20, 'abcXYZ0189')} ", f" {'-'.join(invented_words(rng, 6))}-{rng.randint(1, 9)} ", " password: short "]) + "é end")
        for i in range(900)]
    rows += [(-1, None), (-2, ""), (-3, "token=tokEn=abcdefghijklmnop " + "deadbeef" * 40 + " AKIA12")]
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    learned = 0
    for doc_id, text in rows:
        text = text or ""
        want = [("assign", *m.span()) for m in re.finditer(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base = [(s.kind, s.start, s.end) for s in got[doc_id] if s.kind != "learned"]
        assert sorted(base) == sorted(want)
        learned += len(got[doc_id]) - len(base)
    assert learned < 60


def long_run_documents(rng: random.Random, secret_first: float) -> tuple[list, list, list]:
    """Labelled texts whose runs with a digit all match a pattern, and new texts with one unnamed key of letters each.

    The tokens, passwords and keys are random strings, made up for these tests.
    """
    letters = "BCDFGHJKLMNPQRSTVWXZ"
    key = lambda n, of: "".join(rng.choice(of) for _ in range(n))
    prose = lambda: " ".join(invented_words(rng, 9) + ["".join(invented_words(rng, 7))] + invented_words(rng, 3))
    known = []
    for i in range(900):
        part = rng.choice([f'token = "{key(40, "0123456789abcdef")}"', f"password: {key(24, letters)}"]) if i % 3 == 0 else prose()
        known.append((f"{part} {prose()}" if rng.random() < secret_first else f"{prose()} {part} {prose()}",))
    keys = [key(24, letters) for _ in range(100)]
    return known, keys, [(i, f"{prose()} {k} {prose()}") for i, k in enumerate(keys)]


def learned_findings(spark, known: list, keys: list, fresh: list) -> Counter:
    got = secrets.find_secrets(spark.createDataFrame(fresh, "doc_id long, text string"),
                               labelled=spark.createDataFrame(known, "text string")).collect()
    return Counter("key" if fresh[r.doc_id][1][s.start:s.end] == keys[r.doc_id] else "word"
                   for r in got for s in r.secrets if s.kind == secrets.LEARNED)


def test_network_learns_from_long_words(spark):
    found = learned_findings(spark, *long_run_documents(random.Random(21), secret_first=0.5))
    assert found["key"] > 50 and found["word"] < 5


def test_network_learns_from_rare_secrets(spark):
    """One text in 100 has a token, a random string made up for this test."""
    rng = random.Random(31)
    texts = [(" ".join("".join(invented_words(rng, 7)) for _ in range(10)) + (f" token = {rng.getrandbits(160):040x}" if i % 100 == 0 else ""),)
             for i in range(1200)]
    model = secrets.learn_secrets(spark.createDataFrame(texts, "text string"), examples=60)
    assert np.isfinite(model.threshold)


def test_network_finds_held_out_secrets():
    """Random strings of two kinds, made up for this test: mixed keys are secret, plain numbers are not."""
    rng = random.Random(8)
    texts = [("".join(rng.choice("abcdefABCDEFxyzXYZ0189_") for _ in range(24)), 1) if i % 3 == 0 else
             ("".join(rng.choice("0123456789") for _ in range(16)), 0) for i in range(1500)]
    codes = np.array([secrets.windows("id " + t + " end", 3, 3 + len(t))[0] for t, _ in texts])
    truth = np.array([s for _, s in texts])
    model = secrets.fit_network(codes[:1000], truth[:1000])
    found = model.probability(codes[1000:]) >= model.threshold
    assert found[truth[1000:] == 1].mean() > 0.93 and found[truth[1000:] == 0].mean() < 0.05


def test_language(spark, docs, rows):
    rng = random.Random(6)
    train = [(" ".join(invented_words(rng, 50, lang)), lang) for lang in VOWELS for _ in range(40)]
    train += [(None, "en"), ("text", None)]
    got = language.identify_language(docs, spark.createDataFrame(train, "text string, lang string")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.text is None or not any(map(str.isalpha, r.text)):
            assert (r.lang_pred, r.score) == ("und", 0)
        elif r.doc_id is not None and (r.doc_id < 60 and len(r.text) > 40 or r.doc_id == 204):
            assert r.lang_pred == r.lang and 0.5 < r.score <= 1


def test_last_letter_before_empty_texts_counts(spark):
    docs = spark.createDataFrame([(0, "12 a"), (1, ""), (2, None)], "doc_id long, text string").coalesce(1)
    known = spark.createDataFrame([("a text", "en")], "text string, lang string")
    got = language.identify_language(docs, known).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "en", 1: "und", 2: "und"}


def test_unlabelled_documents_stay(spark):
    texts = ["some words", "é", "12 34 -- !", "", None, "日本", "\U0001f600"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.drop_unidentified(docs).collect()) == [0, 1, 5]


def test_code_lengths_are_exact():
    """Every context's probabilities follow the escape rule, worked out one symbol at a time."""
    rng = np.random.default_rng(2)
    data = rng.choice(np.frombuffer(b"abc d", np.uint8), 300)
    found = language.contexts(data, np.array([0, 300]))
    bits = language.code_lengths(np.bincount(found, minlength=language.SYMBOLS ** 3))
    symbols = [0, 0, *language.SYMBOL[data]]
    follow = defaultdict(Counter)
    for i in range(2, len(symbols)):
        for order in range(3):
            follow[tuple(symbols[i - order:i])][symbols[i]] += 1

    def probability(context, symbol):
        seen = follow[context]
        total = sum(seen.values()) + len(seen)
        if seen[symbol]:
            return seen[symbol] / total
        shorter = probability(context[1:], symbol) if context else 1 / language.SYMBOLS
        return (len(seen) / total if total else 1) * shorter

    for i in range(2, len(symbols)):
        a, b, c = symbols[i - 2:i + 1]
        if (b, c) != (0, 0):
            assert np.isclose(2.0 ** -bits[(a * 64 + b) * 64 + c], probability((a, b), c), rtol=1e-5)


def test_flat_token_files(spark, tmp_path):
    rng = np.random.default_rng(7)
    folder = tmp_path / "tokens"
    folder.mkdir()
    want = []
    for name, lengths, tail in (("a.bin", rng.integers(1, 40, 50), 0), ("b.bin", [300, 1, 1], 5), ("c.bin", [], 0), ("d.bin", [], 3)):
        parts = [np.append(rng.integers(10, 99, n - 1), 7) for n in lengths] + [rng.integers(10, 99, tail)]
        (folder / name).write_bytes(np.concatenate(parts).astype("<u2").tobytes())
        sizes = [*map(int, lengths), *([tail] if tail else [])]
        want += [(name, i, sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    got = token_scan.count_document_tokens(spark, f"file://{folder}", separator=7, block_bytes=32).collect()
    assert sorted((os.path.basename(r.file), r.ordinal, r.start, r.n_tokens) for r in got) == sorted(want)


def test_toxicity_on_held_out_documents(spark, docs, rows):
    """Insults are stand-ins, made up for this test."""
    rng = random.Random(12)
    insults = ["grumbolt", "snarkwit", "blatherer"]

    def text(toxic):
        words = invented_words(rng, rng.randint(20, 90))
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(insults))
        return " ".join(words)

    known = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("a b", None)]
    fresh = [(i, text(i % 4 == 0)) for i in range(200)]
    known = spark.createDataFrame([(i, *row) for i, row in enumerate(known)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), known, texts=known).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got)
    for r in got:
        marked = " ".join(r.text[a:b] for a, b in r.toxic_spans).split()
        assert marked == [w for w in r.text.split() if w in insults]
    odd = toxicity.score_toxicity(docs, known, texts=known).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)


def test_state_probabilities_by_enumeration():
    evidence, moves = np.array([[0.4], [-1.0], [2.0], [0.1]]), np.array([[0.3, -0.2], [-0.7, 0.9]])
    total, toxic, pairs = 0.0, np.zeros(4), np.zeros((2, 2))
    for states in itertools.product((0, 1), repeat=4):
        p = np.exp(sum(evidence[t, 0] * s for t, s in enumerate(states)) + sum(moves[a, b] for a, b in zip(states, states[1:])))
        total += p
        toxic += p * np.array(states)
        for a, b in zip(states, states[1:]):
            pairs[a, b] += p
    got, moved = toxicity.marginals(evidence, moves, pairs=True)
    assert np.allclose(got[:, 0], toxic / total) and np.allclose(moved, pairs / total)


def test_shards(spark, docs, rows):
    table = sharding.lookup_table([f"s{i}" for i in range(10)], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table([f"s{i}" for i in range(9)], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 150
    got = sharding.assign_shards(docs, shards=10, slots=1009).collect()
    names = sharding.lookup_table([f"shard-{i:05d}" for i in range(10)], 1009)
    assert len(got) == len(rows) and all(names[r.slot] == r.shard for r in got)
    path = new_work_dir(spark, "shards")
    sharding.write_shards(docs, path, shards=10, files_per_shard=2)
    assert spark.read.parquet(path).count() == len(rows)


def test_token_store_round_trip(spark, docs, rows):
    path = new_work_dir(spark, "store")
    token_store.write_token_store(docs, path)
    got = sorted(token_store.read_token_store(spark, path).collect(), key=lambda r: r.start)
    ids = {(r[0], r[1]): plain_ids(r[1]) + [token_store.END_OF_DOCUMENT] for r in rows}
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter(
        (r[0], np.array(ids[r[0], r[1]], "<u4").tobytes()) for r in rows)
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:i]) for i in range(len(got))]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)


def test_bit_planes():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 100, 1000):
        ids = rng.integers(0, 1 << 20, n).astype(np.uint32)
        assert (token_store.decode_planes(*token_store.encode_planes(ids, block=64), n, block=64) == ids).all()


def operators(spark, docs):
    bench = spark.createDataFrame([(1, "same row")], "item_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    path = new_work_dir(spark, "store")
    token_store.write_token_store(docs, path)
    return {
        "exact": exact_dedup.mark_copies(docs), "near": near_dedup.mark_near_copies(docs),
        "benchmark": decontaminate.mark_contaminated(docs, bench), "secrets": secrets.find_secrets(docs),
        "language": language.identify_language(docs, docs), "toxicity": toxicity.score_toxicity(docs, labels),
        "shards": sharding.assign_shards(docs), "store": token_store.read_token_store(spark, path),
        "packing": packing.pack_documents(docs).where("piece = 0")}


CLASHING = ["kept", "keep_id", "group_size", "text_sha256", "n_words", "item_ids", "secrets", "score", "lang_pred", "toxic_spans",
            "slot", "shard", "piece", "length", "start", "window", "row", "bucket", "id", "digest", "rank", "key", "n"]


def test_clashing_columns(spark, docs, rows):
    wide = docs.where("doc_id is null or doc_id != 204").selectExpr("*", *(f"'old' as {c}" for c in CLASHING))
    for name, result in operators(spark, wide).items():
        assert len(result.collect()) == len(rows) - 1, name


def test_filters_keep_columns_named_like_results(spark):
    names = ["score", "lang_pred", "kept", "keep_id", "group_size", "text_sha256", "n_words", "n_hit", "n_items", "item_ids", "contaminated"]
    rows = [(i, " ".join(invented_words(random.Random(i), 30)), "en", *(f"{c} {i}" for c in names)) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    bench = spark.createDataFrame([(1, "other")], "item_id long, text string")
    for kept in (language.drop_unidentified(docs), exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs),
                 decontaminate.drop_contaminated(docs, bench)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_empty_tables(spark, docs):
    for name, result in operators(spark, docs.where("false")).items():
        assert result.collect() == [], name
