"""The text operators on small made-up rows, against brute force, round trips and held-out accuracy."""

import base64
import gzip
import hashlib
import os
import random
import zlib
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfunnel.llm import (bpe, decontaminate, passages, quality, secrets, simhash, surrogates, token_store,
                             toxicity, warc)

WORDS = ["".join(random.Random(i).choices("abdeilmnorst", k=4 + i % 5)) for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Made-up texts with the oddities every operator has to bear: nulls, empty and blank texts, one very
# long word, repeated rows, a missing id.  The extra columns bear names that operators use themselves.
ODD = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, " \n\t "), (6, "x" * 30_000), (7, "Ünï 日本 é"),
       (8, prose(8, 3000)), (9, prose(9)), (9, prose(9)), (None, prose(10)), (11, "a"), (12, "a b\n\na b\r\n  c")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.select("*", F.lit("?").alias("kept"), F.lit(0).alias("ids"), F.lit(1).alias("score"),
                       F.lit("k").alias("text_key"), F.lit(2).alias("fingerprint"), F.lit(3).alias("data"))


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def by_text(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_quality_rules(odd, nothing):
    got = quality.quality_verdicts(odd, measures=("n_words", "n_repeat_words", "n_dup_lines")).collect()
    assert len(got) == len(ODD)
    kept = {r.doc_id for r in got if r.kept}
    assert {1, 2, 9, None} <= kept and not kept & {3, 4, 5, 6, 7, 11, 12}
    assert quality.quality_verdicts(nothing).count() == 0
    page = quality.Page(b"a b c d e x a b c d e y")
    assert (page.n_words, page.n_repeat_words, page.word_chars) == (12, 10, 12)


def test_rule_order_puts_cheap_rejections_first():
    slow = quality.Rule("slow", lambda p: sum(range(20_000)) and p.n_words < 10)
    fast = quality.Rule("fast", lambda p: p.n_words < 10)
    assert [r.name for r in quality.order_rules([b"a b"] * 50, (slow, fast))] == ["fast", "slow"]


def test_toxicity_on_held_out_texts(spark, odd, nothing):
    # "vexword" stands for an insult
    rows = [(i, prose(i, 40) + (" vexword " + prose(i + 5000, 5) if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    got = toxicity.score(docs, model).where("doc_id >= 900").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got) >= 0.97 * len(got)
    assert len(model.index) < 5_000
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    empty = toxicity.fit(nothing, docs.select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score(odd, empty).collect()} == {0.5}


def test_secrets_in_layers(spark, odd, nothing):
    secret = 'password = "not-a-real-one"'  # made up for this test
    nested = quote(base64.b64encode(gzip.compress(secret.encode())).decode(), safe="")
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    text = f"é {secret} then {nested} and {escaped} end"
    found = secrets.find_secrets(text)
    assert [(k, d) for _, _, k, d in found] == [(0, 0), (0, 2), (0, 1)]
    assert text[found[1][0]:found[1][1]] == nested
    assert escaped.startswith(text[found[2][0]:found[2][1]])
    assert "not-a-real-one" not in secrets.redact(text, found)
    loop = "%2525" * 3
    assert secrets.find_secrets(loop) == []
    assert secrets.scan_secrets(odd).where("size(secrets) > 0").count() == 0
    assert by_text(secrets.redact_secrets(odd), "doc_id", "text") == sorted(ODD, key=repr)
    assert secrets.scan_secrets(nothing).count() == 0


@pytest.mark.parametrize("around", ["\ufeff{}", "a\u00a0b {}", "a\u200bb {}", "\0{}\0"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "utf-16-be"])
def test_secrets_beside_unprintable_characters(around, encoding):
    inner = around.format("password = not-a-real-one").encode(encoding)  # made up for this test
    text = base64.b64encode(inner).decode()
    assert secrets.find_secrets(f"see {text} end") == [(4, 4 + len(text), 0, 1)]


def test_secrets_beside_bytes_of_another_encoding():
    inner = "café, password = not-a-real-one".encode("latin-1")  # made up for this test
    for text in (base64.b64encode(inner).decode(), "".join(f"%{b:02X}" for b in inner)):
        assert "[secret]" in secrets.redact(text, secrets.find_secrets(text))


@pytest.mark.parametrize("width", [64, 70, 76])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n  "])
def test_secrets_in_wrapped_base64(width, pack, line_break):
    for shift in range(60):
        inner = f"{prose(1, 8)[:shift]} password = not-a-real-one {prose(2, 30)}"  # made up for this test
        flat = base64.b64encode(pack(inner.encode())).decode()
        text = line_break.join(flat[i:i + width] for i in range(0, len(flat), width))
        assert secrets.find_secrets(f"-----BEGIN X-----\n{text}\n-----END X-----") == [(18, 18 + len(text), 0, 1)]


def test_secrets_in_later_members_of_a_gzip_stream():
    members = [b"first", b"", b"password = not-a-real-one"]  # made up for this test
    text = base64.b64encode(b"\0\0".join(map(gzip.compress, members))).decode()
    assert secrets.find_secrets(text) == [(0, len(text), 0, 1)]


def test_secrets_in_lists_of_encoded_values():
    inner = ["password = not-a-real-one", "token = not-a-real-two!!!"]  # made up for this test
    text = "\n".join(base64.b64encode(zlib.compress(x.encode())).decode().rstrip("=") for x in inner)
    assert secrets.redact(text, secrets.find_secrets(text)).replace("[secret]", "").strip() == ""


def test_secrets_encoded_twice_are_found_twice():
    inner = base64.b64encode(b"see password = not-a-real-one now").decode()  # made up for this test
    outer = base64.b64encode(f"and {inner} there".encode()).decode()
    assert [d for *_, d in secrets.find_secrets(f"{outer} {inner} {outer} {inner}")] == [2, 1, 2, 1]


def test_large_layers_are_scanned_piece_by_piece():
    import tracemalloc
    packer = zlib.compressobj()
    data = b"".join([*[packer.compress(b"%08d " % i * 116_000) for i in range(200)],  # about 200 MB
                     packer.compress(b"password = not-a-real-one"), packer.flush()])  # made up for this test
    text = base64.b64encode(data).decode()
    tracemalloc.start()
    assert secrets.find_secrets(text) == [(0, len(text), 0, 1)]
    assert tracemalloc.get_traced_memory()[1] < 40 << 20
    tracemalloc.stop()


def test_surrogates(spark, odd, nothing):
    # people, numbers and addresses made up for this test
    texts = ["Write to ann.b@mail.example.com or call +1 (017) 555-0113.", "From 10.1.2.3: Mrs Linda Novak. Novak paid.",
             "ann.b@mail.example.com again, card 4111111111111111", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, b"key").collect()}
    for real in ("ann.b@", "555-0113", "10.1.2.3", "Linda", "Novak", "4111111111111111"):
        assert not any(real in t for t in out.values())
    assert out[3] == texts[3]
    assert out[0].split()[2] == out[2].split()[0]
    assert any(n in out[1] for n in surrogates.GIVEN["f"][0])
    assert surrogates._luhn(out[2].split()[-1])
    ips = {surrogates.surrogate(b"k", "ip", f"10.0.{i // 256}.{i % 256}") for i in range(2000)}
    assert len(ips) == 2000
    assert by_text(surrogates.replace_personal_data(odd, b"key"), "doc_id", "text") == sorted(ODD, key=repr)
    assert surrogates.replace_personal_data(nothing, b"key").count() == 0


def test_every_kind_of_personal_data_is_found_alone_in_a_text(spark):
    # numbers, addresses and people made up for this test
    alone = ["a@b.example", "10.1.2.3", "+33 6 12 34 56 78", "+49 30 12 34 56 78", "(555) 555-0113", "555.555.0113",
             "123-45-6789", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "DE12 ABCD EFGH", "Господин Иванов", "г-жа Петрова",
             "Señor Novak"]
    docs = spark.createDataFrame(list(enumerate(alone)), "doc_id long, text string")
    got = {alone[r.doc_id]: r.n_entities for r in surrogates.replace_personal_data(docs, b"key").collect()}
    assert got == dict.fromkeys(alone, 1)


def test_surrogates_avoid_entities_of_the_corpus(spark):
    first = surrogates.surrogate(b"key", "ip", "10.0.0.1")
    known = spark.createDataFrame([("ip", "10.0.0.1"), ("ip", first)], "kind string, entity string")
    got = surrogates._second_choices(b"key", known).collect()
    assert [r.entity for r in got] == ["10.0.0.1"] and got[0].surrogate not in (first, "10.0.0.1")


@pytest.mark.parametrize("text, names", [  # people made up for this test
    ("John Smith lives in Leeds. Smith is", "John Smith Smith"), ("Dr Anna Weber", "Anna Weber"),
    ("Frau Prof. Dr. Novak", "Novak"), ("el señor García López", "García López"), ("Mr. O'Brien's dog", "O'Brien"),
    ("Mr Novak met Anna Weber", "Novak Anna Weber"), ("Hans-Peter von der Aue", "Hans-Peter Aue"),
    ("John F. Smith", "John Smith"), ("доктор Иванов", "Иванов"), ("Prof.Weber", "Weber"), ("Mark the date", ""),
    ("Then Anna I think", ""), ("Markt Platz", "")])
def test_names_of_people(text, names):
    found = surrogates.entities(text)
    assert [e for _, _, _, e in found] == names.split()
    assert not found or surrogates.pc.match_substring_regex(text, surrogates.WORTH_A_LOOK).as_py()


def test_surrogates_are_distinct_when_a_corpus_holds_every_listed_name(spark):
    names = [n for lists in surrogates.GIVEN.values() for x in lists for n in x]
    # more words made up for this test: all of a short format, and letters of other scripts
    names += [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"] + ["Παπαδόπουλος", "Łęcki", "Ğ"]
    emails = [f"{c}@{d}.example" for c in "bcdfghjklmnpqrstvwxyz" for d in "bcdfghjklmnpqrstvwxyz"]
    known = spark.createDataFrame([("name", n) for n in names] + [("email", e) for e in emails],
                                  "kind string, entity string").distinct()
    other = {r.entity: r.surrogate for r in surrogates._second_choices(b"key", known).collect()}
    new = [other.get(r.entity) or surrogates.surrogate(b"key", r.kind, r.entity) for r in known.collect()]
    assert len(set(new)) == len(new) == len({*names, *emails})
    assert not {*new} & {*names, *emails}


def test_archives_round_trip(spark, tmp_path):
    fake = f"text {warc.MAGIC}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n more"
    pages = [(i, f"http://h/{i}", t) for i, t in enumerate(
        ["<p>é</p>", fake, "", None, "<p>é</p>", fake * 40, "\r\n\r\n", *[prose(k, 400) for k in range(40)]])]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("?"))
    warc.write_archives(docs.coalesce(2), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # records and magic lines cross splits
    try:
        got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(pages)
    for i, _, html in pages:
        r, data = got[f"<urn:page:{i}>"], (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), f"sha1:{digest}")
        if i in (3, 4):
            assert (r.record_type, r.refers_to) == ("revisit", f"<urn:page:{ {3: 2, 4: 0}[i]}>")
        else:
            assert (r.record_type, bytes(r.payload)) == ("response", data)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_archives_of_one_record(spark, nothing, tmp_path, broadcast):
    fake = f"{warc.MAGIC}x: y\r\n\r\n"  # looks like a record inside a payload
    pages = [(i - 3, None if i % 2 else "http://h/\n", fake * (i % 3) + str(i)) for i in range(9)]
    pages += [(5, "a", "again"), (5, "b", "and again"), (None, None, None)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(len(pages))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        warc.write_archives(docs, str(tmp_path / "a"))
        got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    name = lambda i: f"<urn:page:{'unknown' if i is None else i}>"
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == sorted((name(i), (t or "").encode()) for i, _, t in pages)
    warc.write_archives(nothing.selectExpr("doc_id page_id", "text url", "text html"), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_archive_ends_at_the_damage(spark, tmp_path):
    docs = spark.createDataFrame([(i, "u", f"page {i}") for i in range(5)], "page_id long, url string, html string")
    warc.write_archives(docs.coalesce(1), str(tmp_path / "a"))
    data = next((tmp_path / "a").glob("part-*")).read_bytes()
    (tmp_path / "b").mkdir()
    third = data.index(b"<urn:page:2>")
    (tmp_path / "b/x.warc").write_bytes(data[:third] + data[third:].replace(b"Content-Length", b"Content-Lost", 1))
    assert sorted(r.record_id for r in warc.read_archives(spark, str(tmp_path / "b")).collect()) == [
        "<urn:page:0>", "<urn:page:1>"]


def test_bpe_equals_the_library_and_round_trips(spark, odd, nothing, ranks):
    import tiktoken
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode_ids(bpe.encode_texts(odd, ranks), ranks).collect()
    want = {(i, (t or "").encode()): library.encode_ordinary(t or "") for i, t in ODD}
    assert len(got) == len(ODD)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id, bytes(r.decoded)]
    words = spark.createDataFrame([(" " + w,) for w in WORDS + ["é", "日本語", "zzzz"]], "w string")
    for r in words.select("w", bpe.merged(F.col("w"), ranks).alias("ids")).collect():
        assert r.ids == library.encode_ordinary(r.w)
    encode = bpe.encoder(ranks, {})
    for i in range(3000):
        t = "".join(random.Random(i).choices("ab E'\n\t .,é1²日́ _s\x1c", k=12))
        assert np.frombuffer(encode(t), "<u4").tolist() == library.encode_ordinary(t)
    assert bpe.encode_texts(nothing, ranks).count() == 0


def test_token_store(spark, odd, nothing, tmp_path):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    library = Tokenizer.from_str(text)
    token_store.write_store(odd, str(tmp_path / "s"), text, end_id=1)
    got = token_store.read_store(spark, str(tmp_path / "s")).orderBy("start").collect()
    at, ids = 0, [r.doc_id for r in got]
    assert ids == [None, *sorted(i for i, _ in ODD if i is not None)]
    for r, t in zip(got, [ODD[10][1], *[t for i, t in sorted(((i, t) for i, t in ODD if i), key=lambda x: x[0])]]):
        want = library.encode(t or "", add_special_tokens=False).ids + [1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, want)
        at += len(want)
    for some in ([ids[1], ids[-1], ids[len(ids) // 2], -5, 10**12], []):
        found = token_store.read_store(spark, str(tmp_path / "s"), some).orderBy("start").collect()
        assert found == [r for r in got if r.doc_id in some]
    token_store.write_store(nothing, str(tmp_path / "e"), text, end_id=1)
    assert token_store.read_store(spark, str(tmp_path / "e")).count() == 0


@pytest.mark.parametrize("top", [0, 1, 50, 10**9])
def test_elias_fano(top):
    values = np.sort(np.random.default_rng(top).integers(0, top + 1, 3000))
    packed = token_store.EliasFano.of(values)
    assert (packed.values() == values).all()
    assert [packed.select(i) for i in range(0, 3000, 37)] == values[::37].tolist()


@pytest.mark.parametrize("group_segments", [20_000, 3])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages_against_brute_force(spark, nothing, keep_first, group_segments):
    length, shared, line = 100, prose(77, 60), prose(78, 12)
    texts = [prose(i, 30) + shared[i * 3:] + prose(i + 100, 20) for i in range(12)]
    texts += [shared, shared, line * 5, "z" * 700, None, "", "é" * 120, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in passages.remove_repeats(docs, length, keep_first, group_segments=group_segments).collect()}
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list] = {}
    for i, d in enumerate(data):
        for s in range(len(d) - length + 1):
            places.setdefault(d[s:s + length], []).append((i, s))
    gone = [np.zeros(len(d), bool) for d in data]
    for same in places.values():
        for i, s in same[1:] if keep_first else same if len(same) > 1 else []:
            gone[i][s:s + length] = True
    for i, d in enumerate(data):
        assert bytes(got[i].kept) == bytes(np.frombuffer(d, np.uint8)[~gone[i]]), i
        assert sum(s.end - s.start for s in got[i].removed) == gone[i].sum()
    assert passages.remove_repeats(nothing).count() == 0


def test_shared_words_against_brute_force(spark, nothing):
    # made-up texts; the shared passages of short words have fewer bytes than a removed string
    rng, size = random.Random(3), 51
    short = lambda n: " ".join(rng.choices(["a", "of", "it", "we", "the", "and", "so", "I", "\u00e9t"], k=n))
    passage, edge, twice = short(70), short(51), short(60)
    texts = [prose(i, 40) + " " + " ".join(passage.split()[i:]) + "\n" + prose(i + 50, 30) for i in range(25)]
    texts += [edge + " x", "y\t" + edge.replace(" ", "\n"), " ".join(edge.split()[1:]), f"{twice} 1 {twice}", "z " * 200,
              "z " * 60 + "q", prose(99, 300), prose(99, 300), f"{edge} 2 {passage} 3 {edge} 4 {edge} 5", None, ""]
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id or 0: r for r in passages.remove_repeats(docs, keep_first=False, words=size).collect()}
    split = [(t or "").split() for t in texts]
    owners: dict[tuple, set] = {}
    for i, ws in enumerate(split):
        for s in range(len(ws) - size + 1):
            owners.setdefault(tuple(ws[s:s + size]), set()).add(i)
    for i, ws in enumerate(split):
        starts = [s for s in range(len(ws) - size + 1) if len(owners[tuple(ws[s:s + size])]) > 1]
        assert got[i].shared_words == len({w for s in starts for w in range(s, s + size)}), i
    assert got[1].shared_words == 69 and not got[1].removed
    assert passages.remove_repeats(nothing, words=size).count() == 0


def test_simhash_groups_against_all_pairs(spark, odd, nothing):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(300)]
    for v in values[:60]:
        for _ in range(6):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.append(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_fingerprints(distinct).collect()
    broken_up = simhash.close_fingerprints(distinct, bucket_members=5).collect()

    def groups(pairs):
        parent = {v: v for v in signed}
        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[root(a)] = root(b)
        out = {}
        for v in signed:
            out.setdefault(root(v), set()).add(v)
        return {frozenset(g) for g in out.values()}

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups(links) == groups(broken_up) == groups(near)
    got = simhash.near_duplicate_groups(odd).collect()
    assert len(got) == len(ODD)
    component = {r.doc_id: r.component_id for r in got}
    assert component[2] == 1 and component[5] == component[4] == 3
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_leaks(spark, odd, nothing):
    items = [(i, f"{prose(i + 900, 25)}? {prose(i + 950, 8)}.") for i in range(40)] + [(98, None), (99, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, f"{prose(i, 300)} {items[i][1].upper()} {prose(i + 50, 90)}") for i in range(10)]
    docs += [(20, items[3][1].split("?")[0]), (21, prose(21, 500)), (22, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(10)]
    index = decontaminate.Index([r for r in items if r[1]])
    for seed in range(200):  # the pruned search finds what scoring every item finds
        rng = random.Random(seed)
        terms = {index.vocabulary[w] for w in index.vocabulary if rng.random() < 0.5}
        score = {}
        for t in terms:
            for i, x in zip(index.items[t], index.shares[t]):
                score[i] = score.get(i, 0) + x
        assert {i for i, _ in index.search(terms)} == {i for i, x in score.items() if x >= decontaminate.MIN_SCORE}
    assert decontaminate.find_leaks(odd, bench).count() == 0
    assert decontaminate.find_leaks(nothing, bench).count() == 0
    assert decontaminate.find_leaks(odd, bench.where("false")).count() == 0


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = [(i, f"{prose(i % 20 + 900, 30 + i)}. {prose(i + 950, 9)}") for i in range(30)]
    docs = [(i, f"{prose(i, 100)} {items[i][1]} {' '.join(items[-i][1].split()[2:-2])} x") for i in range(30)]
    run = lambda: by_text(decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                                   spark.createDataFrame(items, "item_id long, text string")),
                          "doc_id", "item_id", "score", "overlap")
    whole = run()
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 1500)
    assert len(whole) > 40 and any(r[2] < 0.99 for r in whole)
    assert [r[:2] for r in run()] == [r[:2] for r in whole]
    assert np.allclose([r[2:] for r in run()], [r[2:] for r in whole])


def test_pipeline(spark, odd, tmp_path):
    import corpus_pipeline
    leaked = prose(500, 40)
    rows = [(i, prose(i, 200), "en", "s", 1) for i in range(20)]
    rows += [(20, prose(3, 200), "en", "s", 1), (21, "too short", None, None, None),
             (22, f"{prose(22, 100)} {leaked} {prose(23, 100)}", "en", "s", 1), (None, prose(24, 200), "en", "s", 1),
             (25, prose(25, 200) + ' token = "made-up-for-this-test"', "en", "s", 1), (26, None, "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text = {i: t for i, t, *_ in rows}
    assert all(r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest() for r in out if r.doc_id != 25)
    got = {r.doc_id for r in out}
    assert len(got & {3, 20}) == 1 and got - {3, 20} == set(range(20)) - {3} | {None, 25}
