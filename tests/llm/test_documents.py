"""Document operations against brute-force versions, on small invented texts that include odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postwatch.llm import bpe, exact, mixing, near, passages, pii, quality, shards
from postwatch.llm.tables import gather, pack
from postwatch.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, node long"


def _texts() -> dict[int, str | None]:
    """Made-up texts: odd ones, exact and near copies, and passages that several documents share."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "And"] * 60
    words = lambda n: [r.choice(vocabulary) for _ in range(n)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "x" * 5000, "a b a b", "é 漢字 👩‍👩‍👧 end"]
    base, passage = words(120), words(60)
    texts += [" ".join(base), "\n ".join(base), " ".join(base)]
    for _ in range(40):
        copy = base.copy()
        for _ in range(r.randint(1, 5)):
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(words(r.randint(0, 50)) + passage + words(r.randint(0, 50))) for _ in range(25)]
    texts += [" ".join(words(r.randint(1, 200))) for _ in range(60)] + ["An " * 300, "An " * 299, " ".join(words(6000))]
    order = list(range(len(texts)))
    r.shuffle(order)
    return {i * 7: texts[k] for i, k in enumerate(order)}


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names the operators also use."""
    rows = [(i, t, "en", [None, "a", "b", "ç"][i % 4], 1, "x", 5) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None) for i in TEXTS] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")


def _groups(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_exact_duplicates(docs):
    plain = {i: re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for i, t in TEXTS.items()}
    for r in exact.duplicate_groups(docs).collect():
        same = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_drop_duplicates_keeps_whole_rows(docs):
    left = exact.drop_duplicates(docs.union(docs))
    assert left.schema.names == docs.schema.names
    rows = left.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in exact.duplicate_groups(docs).where("kept").collect()}
    assert len(rows) == len({r.doc_id for r in rows}) and all(TEXTS[r.doc_id] == r.text for r in rows)


def test_shards_fit(docs):
    limit = 20_000
    rows = shards.assign_shards(docs, limit).collect()
    sizes: dict[str, int] = {}
    for r in rows:
        assert r.n_bytes == len((TEXTS[r.doc_id] or "").encode())
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert len(rows) == len(TEXTS) and all(r.shard_bytes == sizes[r.shard] and r.fits == (sizes[r.shard] <= limit) for r in rows)
    assert all(r.fits or r.n_bytes > limit for r in rows)
    # No shard is a prefix of another, and a split was needed: two sibling shards never fit together.
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(sizes[n] + sizes[n[:-1] + "10"[int(n[-1])]] > limit for n in names if n and n[:-1] + "10"[int(n[-1])] in sizes)


@pytest.mark.parametrize("k,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates(docs, k, percent):
    sets = {}
    for i, t in TEXTS.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    want = _groups(links, TEXTS)
    got = near.near_duplicates(docs, k, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in TEXTS}


@pytest.mark.parametrize("hot", [10_000, 3])
def test_repeated_passages(docs, hot):
    words = {i: (t or "").encode().split() for i, t in TEXTS.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    removed = 0
    for r in passages.remove_repeats(docs, hot_documents=hot).collect():
        w = words[r.doc_id]
        gone = {j + d for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < r.doc_id for d in range(13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
        removed += len(gone)
    assert removed > 1000


def test_mix_meets_targets(docs):
    rows = mixing.mix_plan(docs).collect()
    total = sum(r.size for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    # Filling up to the caps step by step, as the targets are defined.
    sizes = {s: sum(r.size for r in by[s]) for s in by}
    order = sorted(by, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free = dict.fromkeys(by, 0.0), set(by)
    while free:
        level = (total - sum(target[s] for s in by if s not in free)) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        target.update({s: 3 * sizes[s] if s in over else level * weight[s] for s in free})
        if not over:
            break
        free -= over
    for s in by:
        assert by[s][0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in by[s]) - target[s]) <= 0.05 * target[s]
    assert {(r.doc_id, r.taken) for r in mixing.mix_plan(docs).collect()} == {(r.doc_id, r.taken) for r in rows}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    odd = ["Σας ΟΔΟΣ Σ", "İ ǅ ẞ", "é ́a", "<|endoftext|>hi <|ENDOFTEXT|>", "it's they'LL", "½ ² １２", "\x1c\x1d y\x85z", "ab" * 3000]
    r = random.Random(3)
    odd += ["".join(r.choice("aAbB'sStT\n .!?09é́Σςßİ½漢👩‍<|endoftext|>") for _ in range(50)) for _ in range(300)]
    texts = [*TEXTS.values(), *odd]
    coded = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_decoded=True)
    for r in bpe.decode(coded).join(coded.select("doc_id", F.col("decoded").alias("same")), "doc_id").collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == r.same == library.decode(want, skip_special_tokens=False)


def _base_spans(text: str) -> str:
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_a_process_keeps_one_encoder(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    other = tmp_path / "other.json"
    with open(path, encoding="utf-8") as f:
        other.write_text(f.read() + "\n", encoding="utf-8")
    texts = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    first = bpe._encoder(bpe._vocabulary(texts, path))
    assert bpe._encoder(bpe._vocabulary(texts, path)) is first
    assert bpe._encoder(bpe._vocabulary(texts, str(other))) is not first
    assert len(bpe._encoders) == 1


def test_personal_data(spark):
    # All numbers and addresses here are made up for the test.
    texts = ["", None, "👩 mail a.b@c.de_f@g.h.ij x@y", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255", "4111 1111-1111 1111 and 4111111111111112",
             "+1 (555) 010-9999, +12 +1234567890123456", "a@b@c.de@f.gh", "9" * 3000 + "@x.y", "-@-.- 12", "DE89 3704 0044 0532 0130 00",
             "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"]
    r = random.Random(2)
    texts += ["".join(r.choice("ab1234567890.. --+@ ()_") for _ in range(80)) for _ in range(500)]
    found = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.select("doc_id", pii.span_list(F.col("base")).alias("base"), pii.span_list(F.col("spans")).alias("spans")).collect()}
    assert all(rows[i].base == _base_spans(t or "") for i, t in enumerate(texts))
    more = [set(rows[i].spans.split(",")) - set(rows[i].base.split(",")) for i in range(9, 13)]
    assert more == [{"iban:0:27"}, set(), {"ssn:4:15"}, set()]


def test_account_numbers_before_upper_case_words(spark):
    # Sample numbers, not real accounts.
    short, long = "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"
    texts = [f"{short} BIC X", f"{short} CODE AB", f"{short} {long} {short}", f"{short.replace(' ', '')} NO", f"{long} A", "BE68 5390 0754 7035 BIC"]
    found = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", F.explode("spans").alias("s"))
    places = {(r.doc_id, r.s.start, r.s.end) for r in found.where("s.kind = 'iban'").collect()}
    assert places == {(0, 0, 19), (1, 0, 19), (2, 0, 19), (2, 20, 47), (2, 48, 67), (3, 0, 16), (4, 0, 27)}


def test_quality_on_held_out_texts(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, quality.fit(docs, labels)).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    right = scored.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")).alias("part")).collect()
    assert len(right) == 2 and all(r.part > 0.95 for r in right)


def test_quality_ignores_odd_labels(docs, labels):
    rows = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0.5 for r in rows if not (TEXTS[r.doc_id] or "").strip())


def test_empty_table(docs, labels):
    none = docs.limit(0)
    weights = quality.fit(none, labels)
    for result in (exact.duplicate_groups(none), exact.drop_duplicates(none), shards.assign_shards(none, 100), near.near_duplicates(none),
                   passages.remove_repeats(none), mixing.mix_plan(none), mixing.mix(none), bpe.encode(none), pii.find_pii(none),
                   quality.score(none, weights), quality.keep_good(none, weights)):
        assert result.count() == 0


def test_near_copies_without_ids(spark):
    text = lambda name, last: " ".join([*(f"{name}{i}" for i in range(60)), last])
    rows = [(4, text("a", "x")), (None, text("a", "y")), (None, text("a", "z")), (None, text("b", "x")), (None, text("b", "y")), (9, text("c", "x"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in near.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 4), (None, 4), (None, 4), (None, None), (None, None), (9, 9)], key=str)
    kept = near.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (4, "a"), (9, "c")]


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    odd = spark.createDataFrame([(None, text), (None, None), (3, text), (3, text), (3, None), (5, text)], "doc_id long, text string")
    odd = odd.withColumn("source", F.lit(None).cast("string"))
    assert sorted(r.kept for r in exact.duplicate_groups(odd).where(F.col("text_sha256") != hashlib.sha256(b"").hexdigest()).collect()) == [False, False, True, True]
    assert exact.drop_duplicates(odd).count() == 2
    assert {(r.doc_id, r.component_id) for r in near.near_duplicates(odd).collect()} >= {(3, 3), (5, 3)}
    assert {(r.doc_id, r.n_removed) for r in passages.remove_repeats(odd).collect()} == {(None, 0), (3, 0), (5, 30)}
    for result in (shards.assign_shards(odd, 10), mixing.mix_plan(odd), bpe.encode(odd), pii.find_pii(odd)):
        assert result.count() == 6


def test_texts_that_share_an_id_are_told_apart(spark):
    words = lambda a, n: " ".join(f"w{i}" for i in range(a, a + n))
    texts = [(1, words(0, 40)), (3, words(0, 40) + " end"), (3, "short text"), (3, words(500, 60))]
    found = {r.n_words: r for r in passages.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {n: r.n_removed for n, r in found.items()} == {40: 0, 41: 40, 2: 0, 60: 0}


def test_long_and_many_matches_of_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [("a@b" + ".c" * 200_000, 1), ("x@y.z " * 100_000, 100_000), ("1 " * 200_000, 0), ("", 0)]
    for text, emails in texts:
        found = pii.find_pii(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert len(found.base) == emails
        if emails > 1:
            assert [(s.start, s.end) for s in found.base] == [(6 * i, 6 * i + 5) for i in range(emails)]


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(i % 50 or None, f"text {i % 70}" if i % 9 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = shards.assign_shards(docs, 200)
    shards.write_shards(docs, placed, str(tmp_path / "out"))
    written = spark.read.schema("doc_id long, text string, _shard string").parquet(str(tmp_path / "out"))
    assert sorted(map(str, ((r.doc_id, r.text) for r in written.collect()))) == sorted(map(str, rows))
    assert written.select("_shard").distinct().count() == placed.select("shard").distinct().count() > 5


def test_columns_that_clash_with_working_names(spark, tmp_path):
    names = ["_number", "_id", "_time", "_times", "_shard", "document", "time", "times", "rank", "row_hash", "node"]
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)), "s", *[f"{n}{i}" for n in names]) for i in range(12)]
    rows.append((None, "no id", "s", *names))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(n + ' string' for n in names)}")
    for kept in (near.drop_near_duplicates(docs), mixing.mix(docs, max_passes=1)):
        assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    shards.write_shards(docs, shards.assign_shards(docs, 500), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.columns == [*docs.columns, "__shard"]
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))


def test_long_words_have_hashes_of_their_own():
    # In these two words the letters are dealt by the parity of the place's bits: sums of powers can't tell them apart.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    found, _ = word_hashes([f"{word} {other}", word, word.upper()])
    assert found[0] == found[2] and len(set(found.tolist())) == 3
    lower, _ = word_hashes([f"{word} {other}", word, word.upper()], lower=True)
    assert lower[0] == lower[2] == lower[3] != lower[1]


def test_texts_meet_once_for_all_shingles_that_the_same_texts_share(spark):
    # Shingles 1 to 3 stand in nodes 10 and 20, shingle 4 also in node 30, and shingle 5 in one component only.
    places = {1: [10, 20], 2: [10, 20], 3: [10, 20], 4: [10, 20, 30], 5: [20, 30]}
    labels = {10: 1, 20: 2, 30: 2}
    rows = [(token, node, 1, node, labels[node]) for token, nodes in places.items() for node in nodes]
    found = near._lists(spark.createDataFrame(rows, "token long, node long, matches int, id long, label long")).collect()
    assert sorted((r.node, r.label, r.tokens) for r in found) == [(10, 1, 1), (10, 1, 3), (20, 2, 1), (20, 2, 3), (30, 2, 1)]
    assert len({(r.list, r.main) for r in found}) == 2


def test_tables_are_gathered_in_the_worker_processes_of_other_steps(spark):
    def parent(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"parent": [os.getppid()]})

    one = pack(np.zeros(1, np.int64))
    tables = spark.range(40).select(F.lit(one).alias("table")).repartition(4)
    found = gather(tables, "int64", 1, lambda a, b: np.full(1, os.getppid()))
    assert found.tolist() == [spark.range(1).mapInArrow(parent, "parent long").first().parent]
    ones = spark.range(40).select(F.lit(pack(np.ones(3, np.int64))).alias("table"))
    assert gather(ones, "int64", 3, np.add).tolist() == [40, 40, 40]
    assert gather(ones.where("false"), "int64", 3, np.add).tolist() == [0, 0, 0]
