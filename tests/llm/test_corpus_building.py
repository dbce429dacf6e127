"""Surrogates, source mixing, packing and archives on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.config import fresh_dir
from eventide.llm.mixing import mix_sources, poisson_cumulative
from eventide.llm.packing import byte_pair_encoding, encoded, pack_documents, plan_sequences
from eventide.llm.surrogates import GIVEN_NAMES, KNOWN_NAMES, redrawn_entities, replace_personal_data, surrogate
from eventide.llm.web_archives import arc_records, convert_arc, read_warc

# All personal data below is made up for the tests.
PRIVATE = [(1, "Call +1 (974) 555-3436 or (974) 555-3436, mail Ann.b@mail3.example.com, ann.b@MAIL3.example.com."),
           (2, "card 4845168114407329 or 4845-1681-1440-7329, ip 97.51.17.173."),
           (3, "Mary Jones met Сергей Петров. Mary Jones left."), (4, None), (5, ""), (None, "x@y.org"),
           (6, "Version 3.1.2 of 2024, order 9777946427004852, clean $1 \\ text")]


def test_surrogates_keep_form_identity_and_clean_texts(spark):
    table = spark.createDataFrame(PRIVATE, "doc_id long, text string").withColumn("kind", F.lit("extra"))
    found = replace_personal_data(table, "key")
    assert found.columns == table.columns
    new = {r.doc_id: r.text for r in found.collect()}
    phones, mails = re.findall(r"\(\d{3}\) \d{3}-\d{4}", new[1]), re.findall(r"[\w.]+@[\w.]+\w", new[1])
    assert phones[0] == phones[1] != "(974) 555-3436" and mails[0] == mails[1] != "ann.b@mail3.example.com"
    cards = re.findall(r"4[\d-]{15,}", new[2])
    assert cards[0] == cards[1].replace("-", "") != "4845168114407329" and "97.51.17.173" not in new[2]
    first, second = re.match(r"(\w+ \w+) met [А-Яа-я]+ [А-Яа-я]+\. (\w+ \w+) left\.", new[3]).groups()
    assert first == second != "Mary Jones"
    assert (new[4], new[5], new[6]) == (None, "", PRIVATE[-1][1]) and new[None] != "x@y.org"


def test_personal_data_is_found_beside_other_digits_and_by_context(spark):
    # made up: what must go, and what must stay around it
    cases = [("", "4111 1111 1111 1111", " 12/27"), ("", "4111111111111111", " 123"), ("", "4111 1111 1111 1111", " 123 12/27"),
             ("", "5500005555555559", "-123"), ("", "378282246310005", " 1234"), ("", "4222222222222", " 123"),
             ("", "4000000000000000006", "."), ("call ", "555-123-4567", " now"), ("", "555.123.4567", ""), ("", "06 12 34 56 78", ""),
             ("", "0171 1234567", ","), ("by ", "Jennifer Walsh", "."), ("Dr. ", "Quillon Abara", " came"), ("Mrs ", "Okafor", ","),
             ("my name is ", "Xanthe Moor", "."), ("меня зовут ", "Ярослава Кнут", ".")]
    plain = ["on 01.02.2023 12:30", "2023-01-02 10", "ISBN 978-3-16-148410-0", "New York", "4111 1111 1111 1112 12/27", "1 234 567 890"]
    rows = [(i, "".join(c)) for i, c in enumerate(cases)] + [(100 + i, t) for i, t in enumerate(plain)]
    new = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    wrong = [(c, new[i]) for i, c in enumerate(cases) if c[1] in new[i] or not (new[i].startswith(c[0]) and new[i].endswith(c[2]))]
    assert (wrong, [new[100 + i] for i in range(len(plain))]) == ([], plain)
    assert not {n for k in GIVEN_NAMES for n in GIVEN_NAMES[k]} & {n for k in KNOWN_NAMES for n in KNOWN_NAMES[k]}


def test_colliding_surrogates_are_drawn_again(spark):
    entities = spark.range(20).select(F.lit("phone").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("value"))
    attempts = redrawn_entities(entities, "key")
    used = entities.join(attempts, ["kind", "value"], "left").fillna(0, ["attempt"])
    drawn = [r[0] for r in used.select(surrogate(F.col("kind"), F.col("value"), "key", F.col("attempt"))).collect()]
    assert len(set(drawn)) == 20 and not set(drawn) & {f"{i:02}" for i in range(20)}


def test_mixture_has_the_target_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 4 else None) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("old"))
    found = mix_sources(table, {"big": 1, None: 3})
    sizes = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 2000) < 250 and abs(sizes[None] - 6000) < 500
    assert found.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert mix_sources(table.limit(0)).count() == 0
    assert poisson_cumulative(0) == [1.0] and poisson_cumulative(800)[-1] == pytest.approx(1)


def test_plan_places_every_piece_without_gaps():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.choice([8, 16, 64])
        counts = {n: rng.randint(1, 99) for n in rng.sample(range(1, capacity + 1), rng.randint(1, capacity))}
        placed, ranks = {}, {n: [] for n in counts}
        for length, first, end, sequence, each, offset in plan_sequences(counts, capacity):
            for r in range(first, end):
                ranks[length].append(r)
                placed.setdefault(sequence + (r - first) // each, []).append((offset + (r - first) % each * length, length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for pieces in placed.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    fast, rng = byte_pair_encoding(tokenizer.to_str()), random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices([*" \n\t\x1c\x85\xa0ab1'!é日", "<|endoftext|>"], k=30))
        assert encoded(fast, text) == tokenizer.encode(text, add_special_tokens=False).ids
    # Very long gaps.
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_100_000 + "<|endoftext|>b", " " * 1_100_000):
        assert encoded(fast, text) == tokenizer.encode(text, add_special_tokens=False).ids
    rows = [(1, "word " * 5000), (2, None), (2, ""), (None, "a b"), (3, "long text " * 20), (4, "a<|endoftext|> b")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    long = sorted((r.piece, r.start, r.length) for r in found if r.doc_id == 1)
    total = len(tokenizer.encode("word " * 5000, add_special_tokens=False).ids) + 1
    assert sum(n for _, _, n in long) == total and {n for _, _, n in long[1:]} == {1024} and len(found) == len(long) + 5
    assert [r.length for r in found if r.doc_id == 4] == [4]
    assert len({r.sequence_id for r in found}) == -(-sum(r.length for r in found) // 1024)


def test_archives_convert_and_read_back(spark):
    # records of both ARC versions, one payload three times
    def record(url, payload, extra=""):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        return f"{url} 192.0.2.1 20240102030405 text/html {extra}{len(block)}\n".encode() + block + b"\n"

    one = b"1 0 made up\nURL IP-address Archive-date Content-type Archive-length\n"
    two = b"2 0 made up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    same = b"x\r\n\r\nWARC/1.1 \xff" * 100
    first = b"filedesc://a.arc 0.0.0.0 20240102030405 text/plain %d\n%s\n" % (len(one), one)
    first += record("http://a/1", same) + record("http://a/with space", b"") + record("http://a/3", same)
    second = b"filedesc://b.arc 0.0.0.0 20240102030405 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(two), two)
    second += record("http://b/9", same, "200 - - 0 b.arc ")
    folder = fresh_dir(spark, "arc")
    os.makedirs(folder.removeprefix("file:"))
    for name, content in (("a.arc", first), ("b.arc", second), ("empty.arc", b"")):
        with open(os.path.join(folder.removeprefix("file:"), name), "wb") as file:
            file.write(content)
    warc = fresh_dir(spark, "warc")
    convert_arc(spark, folder, warc, prefer=F.col("url"))
    found = {r.fields["WARC-Target-URI"]: r for r in read_warc(spark, warc).collect()}
    assert {u: r.fields["WARC-Type"] for u, r in found.items()} == {
        "http://a/1": "revisit", "http://a/with space": "response", "http://a/3": "revisit", "http://b/9": "response"}
    assert bytes(found["http://b/9"].payload) == same and bytes(found["http://a/1"].payload) == b""
    assert found["http://a/1"].fields["WARC-Refers-To"] == found["http://b/9"].fields["WARC-Record-ID"]
    assert found["http://a/3"].fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(same).hexdigest()
    assert found["http://b/9"].fields["WARC-Date"] == "2024-01-02T03:04:05Z"


def test_malformed_archives_are_errors():
    with pytest.raises(ValueError, match="not an ARC record"):
        list(arc_records(b"http://a 1.1.1.1 20240102030405 text/html 999\nshort"))
