"""Spelling variants, conversation repair and pair encoding against brute force on small made-up rows."""

import hashlib
import heapq
import random
import uuid

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import conversation_repair, pair_encoding, spelling_variants
from clickflow.llm.length_packing import default_tokenizer
from clickflow.runtime import run_dir


@pytest.fixture
def scratch(spark):
    return run_dir(spark, uuid.uuid4().hex)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_variants_equal_all_pairs(spark, scratch):
    random.seed(5)
    words = {"".join(random.choices("abé", k=random.randint(6, 8))): random.choice([5, 25, 26, 130, 700]) for _ in range(250)}
    words |= {"straße" + "n" * k: 5 ** k for k in range(1, 5)}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"), scratch).collect()
    assert {tuple(r) for r in got} == {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.spelling_variants(none, scratch + "-none").count() == 0


def test_signatures_of_a_stored_table_are_not_broadcast(spark, scratch):
    spark.createDataFrame([("letter", 9), ("lettre", 9)], "word string, n long").write.parquet(f"{scratch}/words")
    words = spark.read.parquet(f"{scratch}/words")
    for found in (spelling_variants.near_words(words), spelling_variants.spelling_variants(words, scratch)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straße straße STRASSE École-école x1abcdef",), (None,), ("",)], "text string")
    assert {r.word: r.n for r in spelling_variants.count_words(docs, 5).collect()} == {
        "straße": 2, "strasse": 1, "École": 1, "école": 1, "abcdef": 1}


def cheapest(turns):
    """Faults and the cheapest edits of one conversation, by search over all of them."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    faults, seen = [], set()
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, new[0], (*out, f"{new}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, new[0], (*out, f"{new}:{text}")))
                if (last, (role or " ")[0]) in legal:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark, scratch):
    """The turns are made up; one conversation is longer than a chunk."""
    random.seed(8)
    turn = lambda i: (random.choice([i, i, i, None]), random.choice(["system", "user", "assistant", "user", "assistant", None]),
                      random.choice(["", " \n", None, "Same.", f"Text {i}.", f"Cut {i}", f"Why {i}?"]))
    talks = {c: [turn(i) for i in range(random.randint(1, 12))] for c in range(150)} | {None: [turn(i) for i in range(6)], 900: [turn(i) for i in range(2600)]}
    rows = [(c, *t) for c, talk in talks.items() for t in talk]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = conversation_repair.repair_conversations(turns, scratch)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.conversation_digests(repaired).collect()}
    empty = hashlib.sha256().hexdigest()
    got = {r.conv_id: ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, digests.get(r.conv_id, empty)) for r in report.collect()}
    assert got == {c: cheapest(talk) for c, talk in talks.items()}
    assert conversation_repair.repair_conversations(turns.limit(0), scratch + "-none")[0].count() == 0


def test_ids_and_texts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    random.seed(9)
    texts = [None, "", " \n", "aaaaaaa aaaa zz", "It's A.B. 12,5 İ ΑΣ é ́x a b \x1c 漢字 😀", "x<|endoftext|>y <|ENDoftext|>", "word " * 50_000]
    texts += ["".join(random.choices("aabcé 's1!\n日<|", k=80)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = pair_encoding.encode_texts(docs, default_tokenizer())
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == want
    decoded = pair_encoding.decode_ids(encoded, default_tokenizer()).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == [tokenizer.decode(ids, skip_special_tokens=False) for ids in want]
    assert pair_encoding.encode_texts(docs.limit(0), default_tokenizer()).count() == 0


def test_large_batches_are_handled_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_000))], names=["doc_id"])
    found = list(pair_encoding.parts(batch, np.full(1_000, 10_000)))
    assert max(part.num_rows for part in found) * 10_000 <= pair_encoding.SPLIT_BYTES
    assert pa.Table.from_batches(found).column("doc_id").to_pylist() == list(range(1_000))
    assert [part.num_rows for part in pair_encoding.parts(batch.slice(0, 0), np.empty(0))] == [0]


def test_runs_of_one_letter_merge_from_the_left():
    merges = pair_encoding.Merges({"vocab": {"a": 0, "b": 1, "aa": 2, "aab": 3}, "merges": ["a a", "aa b"]})
    symbols = np.array([0, 0, 0, 1, 0, 0, 1])
    assert pair_encoding.merge_all(symbols, np.array([4, 3]), merges).tolist() == [2, -1, 0, 1, 3, -1, -1]
