"""Corpus operators against brute force, on small texts that the tests make up."""

import os
import random
import re
import zlib
from datetime import datetime, timezone
from hashlib import sha256
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelog.llm import (contamination, language, lines, packing, quality, rangecoder, repeats, simhash, tokenfile,
                         warc, wordpieces)
from tidelog.llm.components import connected_components
from tidelog.llm.tables import row_key
from tidelog.llm import tokens
from tidelog.llm.tokens import TokenIds, read_vocabulary
from tidelog.session import shared_dir

WORDS = "river stone cloud lamp horse paper window garden silver morning bread table winter forest song".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ".", "\n", "é", "7"]) for _ in range(n))


def documents(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, n_words int, fingerprint string")


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, empty and blank texts, repeated rows, one id with two texts, a very long text."""
    long = prose(1, 30_000)
    rows = [(None, None), (None, "lone text"), (1, ""), (2, " \n\t "), (3, "same"), (3, "same"), (3, "other"),
            (4, long), (5, long), (6, None), (7, "ß İ 漢字 \x1c ½ <|endoftext|>"), (8, "The " * 300)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit(0)).withColumn("n_words", F.lit("x"))


def run_all(docs, spark):
    """Every operator's whole result over some documents, as row counts."""
    vocabulary = read_vocabulary()
    items = spark.createDataFrame([(1, prose(1, 40)), (2, "same"), (None, None), (3, "")], "item_id int, text string")
    path = shared_dir(spark, "tokens")
    tokenfile.write_token_file(docs, vocabulary, path)
    labelled = docs.withColumn("lang", F.lit("en"))
    results = {
        "languages": language.label_languages(docs, language.train(labelled)),
        "ledger": quality.rule_ledger(docs, F.col("doc_id")),
        "counts": wordpieces.count_tokens(docs, read_vocabulary(name=wordpieces.WORD_VOCABULARY)),
        "repeats": repeats.remove_repeats(docs),
        "lines": lines.drop_repeated_lines(docs),
        "groups": simhash.near_duplicates(docs),
        "file": tokenfile.read_token_file(spark, path),
    }
    contamination.drop_contaminated(docs, items).collect()
    simhash.drop_near_duplicates(docs).collect()
    packing.pack_documents(docs, vocabulary).collect()
    return {name: len(df.collect()) for name, df in results.items()}


def test_every_operator_takes_odd_rows(spark, odd):
    assert set(run_all(odd, spark).values()) == {odd.count()}


def test_every_operator_takes_an_empty_table(spark, odd):
    assert set(run_all(odd.limit(0), spark).values()) == {0}


def test_languages_of_mixed_texts(spark):
    english, greek = [prose(i, 60) for i in range(30)], ["καλη μερα στον κοσμο " * 5] * 5
    rows = [(t, "en") for t in english] + [(t, "el") for t in greek] + [("der hund läuft schnell über die straße " * 4, "de")] * 20
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    mixed = "river stone cloud lamp horse paper window, der hund läuft schnell über die straße der hund läuft. κοσμο"
    (lang, score, spans), unknown, empty = model.spans([mixed, "12 !?", None])
    assert [s["lang"] for s in spans] == ["en", "de", "el"] and 0 < score < 1
    assert mixed[spans[1]["start"]:spans[1]["end"]].startswith("der hund") and mixed[spans[2]["start"]:] == "κοσμο"
    assert unknown == empty == ("und", 0.0, [])
    assert language.LanguageModel([], None, None).spans(["text"]) == [("und", 0.0, [])]


def test_quality_measures_match_a_plain_count():
    for seed in range(30):
        text = prose(seed, 5 + seed) + "\n" + prose(seed // 2, 9) + "\n\n" + prose(seed // 2, 9)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        found = dict(zip(quality.MEASURES, quality.measure_text(text)))
        assert (found["n_words"], found["n_repeat_words"]) == (len(words), len(covered))
        assert found["word_chars"] == sum(map(len, words))


def test_rule_ablation_counts_lone_failures(spark):
    docs = documents(spark, [prose(1, 80), "too short", "a # b # c # d # e # f # g", "# # #"])
    ledger = quality.rule_ledger(docs, F.col("doc_id"))
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality.rule_ablation(ledger, "prose-1").collect()}
    assert found["too_short"] == (2, 1) and found["symbols"][0] == 2
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_rule_effects_count_what_the_verdicts_say(spark, scratch):
    texts = [prose(i, 20 + 5 * i) for i in range(12)] + ["too short", "a # b # c # d # e # f # g", "# # #", "SO LOUD " * 20, None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    verdicts = quality.quality_verdicts(spark, scratch).collect()
    effects = {(r["policy"], r["rule"]): r for r in quality.rule_effects(spark, scratch).collect()}
    assert set(effects) == {(p, rule) for p, rules in quality.POLICIES.items() for rule in rules}
    for (policy, rule), effect in effects.items():
        failed = [r["failed_rules"] & quality.policy_mask(policy) for r in verdicts]
        bit = 1 << list(quality.RULES).index(rule)
        assert effect["n_failed"] == sum(f & bit > 0 for f in failed)
        assert effect["n_failed_alone"] == sum(f == bit for f in failed)
        assert effect["n_kept"] == failed.count(0)


def test_quality_verdicts_match_a_plain_count(spark, scratch):
    draw = random.Random(5)
    texts = ["\n".join(draw.choice(["a b c d e f", "one # two", " \t", "", prose(draw.randrange(9), 12)])
                       for _ in range(draw.randrange(9))) for _ in range(80)] + [None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    for row in quality.quality_verdicts(spark, scratch).collect():
        text = texts[row["doc_id"]] or ""
        lines_with_words = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines_with_words) - len(set(lines_with_words))
        assert row["base_failed"] == (n < 10 or 100 * row["n_repeat_words"] > 20 * n)
        assert not (row["base_failed"] and row["kept"])


def test_packing_is_gapless_and_tight():
    lengths = np.random.default_rng(0).integers(1, 2049, 5000)
    sequence, offset = packing.sum_of_squares_pack(lengths, 2048)
    order = np.lexsort((offset, sequence))
    same = np.diff(sequence[order]) == 0
    ends = (offset + lengths)[order]
    assert (offset[order][1:][same] == ends[:-1][same]).all() and (offset[order][1:][~same] == 0).all()
    assert ends.max() <= 2048 and sequence.max() + 1 <= 1.05 * lengths.sum() / 2048
    before = sequence.max() + 1
    packing.refill_emptiest(lengths, sequence, offset, 2048)
    order = np.lexsort((offset, sequence))
    ends, same = (offset + lengths)[order], np.diff(sequence[order]) == 0
    assert (offset[order][1:][same] == ends[:-1][same]).all() and ends.max() <= 2048 and len(set(sequence)) <= before
    pieces = packing.cut(b"\1\0\0\0" * 5000, 2048)
    assert [(p, s, n) for p, s, n, _ in pieces] == [(0, 0, 904), (1, 904, 2048), (2, 2952, 2048)]


def test_token_ids_equal_the_tokenizer(spark):
    plain = Tokenizer.from_str(read_vocabulary())
    encoder = TokenIds(read_vocabulary(), max_bytes=9000)
    for text in [*(prose(i, 100) for i in range(20)), "a  b\n\n c \t\x1c!\x1c! d'really  ", " x<|endoftext|> y²½3 é", "\n a", ""]:
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_texts_encoded_together_look_up_each_chunk_once(monkeypatch):
    texts = [*(prose(i, 100) for i in range(20)), None, "", "\u00a0a  \n", " x<|endoftext|> y", "中文。 𝒜½1 d'really\x85b " * 40, "  "]
    encoder, looked_up = TokenIds(read_vocabulary()), []
    monkeypatch.setattr(encoder, "_look_up", lambda chunks, look_up=encoder._look_up: looked_up.append(chunks) or look_up(chunks))

    def check():
        for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
            assert ids == np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()

    check()
    assert len(looked_up) == 2 and all(len(set(chunks)) == len(chunks) for chunks in looked_up)  # before and after the special token
    monkeypatch.setattr(tokens, "PART", 90)
    check()


def test_many_rare_words_are_remembered(monkeypatch):
    draw, asked = random.Random(5), []
    texts = [" ".join("".join(draw.choices("abcdefgh", k=9)) for _ in range(800)) for _ in range(15)]
    monkeypatch.setattr(tokens, "PART", 9000)
    encoder = TokenIds(read_vocabulary(), max_bytes=1 << 20)
    first, tokenizer = list(encoder.encode_all(texts)), encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(
        encode_batch_fast=tokenizer.encode_batch_fast,
        model=SimpleNamespace(tokenize=lambda word: asked.append(word) or tokenizer.model.tokenize(word)))
    assert list(encoder.encode_all(texts)) == first and not asked


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 5000])
def test_range_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 50_000).astype("<u4")
    model, blocks, checksums = rangecoder.encode(ids)
    assert (rangecoder.decode(model, blocks, checksums, size) == ids).all()
    if size:
        with pytest.raises(rangecoder.BlockChecksumError):
            rangecoder.decode(model, blocks, [checksums[0] ^ 1, *checksums[1:]], size)


def test_coder_adapts_once_a_run(monkeypatch):
    ids, learned = np.random.default_rng(1).integers(0, 300, 5000).astype("<u4"), []
    learn = rangecoder.Mixer.learn
    monkeypatch.setattr(rangecoder.Mixer, "learn", lambda *a: learned.append(1) or learn(*a))
    model, blocks, checksums = rangecoder.encode(ids)
    assert len(learned) == rangecoder.BLOCK // 16
    assert (rangecoder.decode(model, blocks, checksums, len(ids)) == ids).all()
    assert len(learned) == 2 * rangecoder.BLOCK // 16


def test_coder_finds_damaged_bytes():
    ids = np.random.default_rng(2).integers(0, 300, 5000).astype("<u4")
    model, blocks, checksums = rangecoder.encode(ids)
    for at in (0, 5, len(blocks[1]) // 2):
        damaged = bytearray(blocks[1])  # damaged on purpose, for this test
        damaged[at] ^= 0xFF
        with pytest.raises(rangecoder.BlockChecksumError):
            rangecoder.decode(model, [blocks[0], bytes(damaged), *blocks[2:]], checksums, len(ids))


def test_coded_ids_are_smaller_than_deflated_ones(spark):
    encoder = TokenIds(read_vocabulary())
    ids = np.frombuffer(encoder.encode(prose(3, 60_000)), "<u4")
    model, blocks, _ = rangecoder.encode(ids)
    assert len(model) + sum(map(len, blocks)) < len(zlib.compress(ids.astype("<u2").tobytes()))


def test_token_files_hold_what_the_tokenizer_gives(spark):
    texts = [prose(i, 50 * i) for i in range(30)] + [None, "", "a <|endoftext|> b", "é" * 5000]
    path = shared_dir(spark, "token_file")
    tokenfile.write_token_file(documents(spark, texts).repartition(5), read_vocabulary(), path)
    plain, start = Tokenizer.from_str(read_vocabulary()), 0
    found = {r["doc_id"]: r for r in tokenfile.read_token_file(spark, path).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (
            start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4


@pytest.mark.parametrize("window", [4, 10, 12])
def test_passages_match_a_plain_search(spark, window):
    texts = [prose(i, 200) for i in range(20)]
    items = [" ".join(texts[3].split()[40:70]), texts[5][:200], "not there at all " * 5, "song"]
    texts[7] += " " + items[0].upper()
    found = contamination.contamination(documents(spark, texts), spark.createDataFrame(
        list(enumerate(items)), "item_id int, text string"), window)
    got = {r["row"]: (r["n_hit"], list(r["items"])) for r in found.collect()}

    def cut(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    keys = {r["doc_id"]: r["row"] for r in documents(spark, texts).select("doc_id", row_key().alias("row")).collect()}
    for i, text in enumerate(texts):
        words, hit, which = cut(text), set(), set()
        for item_id, item in enumerate(map(cut, items)):
            n = min(window, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    which.add(str(item_id))
        assert got.get(keys[i], (0, [])) == (len(hit), sorted(which))


def test_slack_finds_a_quote_with_an_extra_word(spark):
    quote = "one two three four five six seven eight nine ten eleven twelve"
    docs = documents(spark, ["zero " + quote.replace("six", "six extra")])
    items = contamination.item_words(spark.createDataFrame([(1, quote)], "item_id int, text string"))
    index = contamination.build_index(docs, items.select("word").distinct())
    assert contamination.find_passages(index, items).isEmpty()
    assert not contamination.find_passages(index, items, slack=1).isEmpty()


def test_more_languages_than_a_byte_counts(spark):
    """Invented languages, each with words of its own."""
    words = [[f"{a}{b}{c}{b}{a}" for c in "aeiou"] for a in "bcdfghjklmnpqrst" for b in "vwxyzaeiou"]
    rows = [(" ".join(w * 4), f"l{i:03}") for i, w in enumerate(words)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 160 and [lang for lang, _, _ in model.spans([t for t, _ in rows])] == [name for _, name in rows]


def capture_report(archive, replica):
    """Counts of sound and damaged copies, and whether the contents agree, of every capture worth a look."""
    def held(rows, i):
        rows = [r for r in rows if r[0] == i]
        sound = [r for r in rows if r[4] is not None and r[3] and r[3].lower() == sha256(r[4]).hexdigest()]
        return len(sound), len(rows) - len(sound), {(r[1], r[2], bytes(r[4])) for r in sound}

    for i in {r[0] for r in archive + replica}:
        (a, b, ours), (c, d, theirs) = held(archive, i), held(replica, i)
        if b or d or ours != theirs:
            yield i, a, b, c, d, bool(ours) and ours == theirs


@pytest.fixture(scope="module")
def archives():
    """Two archives with all kinds of damage, made up for the tests."""
    noon = datetime(2026, 3, 5, 12, 0, 0, 123000, timezone.utc)

    def copy(i, body=b"<p>%d</p>", url="http://x/", digest=None, time=noon):
        body = body and body.replace(b"%d", b"%d" % i)
        return i, url and f"{url}{i}", time, digest or sha256(body or b"").hexdigest(), body

    ours = [copy(i) for i in range(0, 900, 3)] + [copy(3), copy(10**9), copy(7, b"\xff\r\n\r\n"), copy(8, b""), copy(9, url=None), copy(9, time=None)]
    theirs = [copy(i) for i in range(0, 900, 3) if i != 30] + [copy(10**9), copy(7, b"\xff\r\n\r\n"), copy(8, b""), copy(9, url=None), copy(9, time=None)]
    theirs[5], theirs[6] = copy(15, b"lost bytes"), copy(18, digest="0" * 64)
    for side in (ours, theirs):  # two versions of one capture in both archives
        side += [copy(600, b"other"), copy(601, None), (602, None, None, None, b"x"), copy(603, digest=sha256(b"<p>603</p>").hexdigest().upper())]
    return ours, theirs


CAPTURES = "record_id bigint, url string, captured timestamp, digest string, body binary"


def test_audit_finds_exactly_the_damage(spark, archives):
    ours, theirs = (spark.createDataFrame(rows, CAPTURES) for rows in archives)
    found = {tuple(r) for r in warc.audit_replica(ours, theirs).collect()}
    assert found == set(capture_report(*archives)) and len(found) > 4
    assert {(r[0], *r[3:5], *r[1:3], r[5]) for r in map(tuple, warc.audit_replica(theirs, ours).collect())} == found
    assert {r.record_id for r in warc.audit_replica(ours, ours).collect()} == {601, 602}
    assert warc.audit_replica(ours.limit(0), ours.limit(0)).isEmpty()


def test_archives_as_warc_files(spark, archives, scratch):
    for rows, name in zip(archives, ("a.warc", "b.parquet")):
        table = spark.createDataFrame(rows, CAPTURES)
        warc.write_warc(table, f"{scratch}/{name}") if name.endswith("warc") else table.write.parquet(f"{scratch}/{name}")
    assert set(map(tuple, warc.read_warc(spark, f"{scratch}/a.warc").collect())) == set(map(tuple, spark.createDataFrame(archives[0], CAPTURES).collect()))
    found = warc.replica_audit(spark, scratch, "a.warc", "b.parquet").collect()
    assert {tuple(r) for r in found} == set(capture_report(*archives))


def test_repeated_strings_match_a_plain_search(spark):
    texts = [prose(i, 120) for i in range(12)]
    texts[3] = texts[1][50:450] + texts[3]
    texts[4] = texts[2][:199] + "|" + texts[1][100:299] + "|" + texts[5][10:215]
    texts += [texts[6], "é" * 300, None, "ab" * 150]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for d, b in enumerate(raw):
        gone = {i + k for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for k in range(200)}
        assert got[d] == bytes(x for i, x in enumerate(b) if i not in gone)


def test_piece_counts_match_greedy_search():
    draw, end = random.Random(0), wordpieces.END_OF_WORD
    pieces = {tuple(draw.choices(b"abc", k=draw.randint(1, 5))) + draw.choice([(), (end,)]) for _ in range(60)}
    pieces |= {(c,) for c in b"abc"}
    counter = wordpieces.PieceCounter(sorted(pieces))
    for _ in range(500):
        rest, n = (*draw.choices(b"abc", k=draw.randint(1, 15)), end), 0
        word = bytes(rest[:-1])
        while rest not in ((), (end,)):
            size = max(k for k in range(1, len(rest) + 1) if rest[:k] in pieces)
            rest, n = rest[size:], n + 1
        assert counter.count_word(word) == n


def without_repeated_runs(texts, length):
    """Texts without runs of non-blank lines that an equal run precedes, by looking at every run."""
    first = {}
    for d, text in enumerate(texts):
        if text is None:
            yield d, None, 0
            continue
        parts = text.split("\n")
        full = [i for i, line in enumerate(parts) if line.strip(" \t\r")]
        gone, kept, last = set(), [], -1
        for at in range(len(full) - length + 1):
            place = first.setdefault(tuple(parts[i] for i in full[at:at + length]), (d, at))
            if place[0] != d or place[1] + length <= at:
                gone.update(range(at, at + length))
        for i, line in enumerate(parts):
            last += i in full
            if last not in gone:
                kept.append(line)
        yield d, "\n".join(kept), len(parts) - len(kept)


@pytest.mark.parametrize("length", [1, 3])
def test_later_runs_of_lines_go(spark, length):
    draw = random.Random(length)
    texts = ["\n".join(draw.choice(["a", "b", "c", "A", "", " \t", "é", "long line"]) for _ in range(draw.randint(0, 25))) for _ in range(60)]
    run = "\n".join(f"line {i} " + prose(i, 8).replace("\n", " ") for i in range(8))
    texts += ["first\n" + run + "\nend", "second\n" + run + "\ntail", None, "", run + "\n\n" + run, "x\n" * 10]
    docs = documents(spark, texts).withColumn("removed_lines", F.lit("mine"))
    got = {tuple(r) for r in lines.drop_repeated_lines(docs, length, "gone").select("doc_id", "text", "gone").collect()}
    assert got == set(without_repeated_runs(texts, length))


def test_simhash_groups_match_all_pairs(spark):
    base = [prose(i, 300) for i in range(40)]
    texts = [*base, *(b + " more" for b in base[:20]), *base[:5], "", None, "one two"]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    group = list(range(len(texts)))
    for _ in range(4):
        for i, j in combinations(range(len(texts)), 2):
            if ((got[i][0] ^ got[j][0]) & (2**64 - 1)).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
    assert [got[i][1] for i in range(len(texts))] == group
    assert simhash.simhash(base[0]) == simhash.simhash(base[0].upper().replace("É", "é"))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 900L, 901L"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_vocabulary_folder_comes_from_the_environment():
    assert read_vocabulary() == read_vocabulary(os.environ["TOKENIZER_DIR"])
