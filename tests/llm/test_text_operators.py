"""Text operators against brute force, the tokenizer library and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import (
    exact_copies,
    license_notices,
    line_rules,
    mixture_packing,
    near_duplicates,
    personal_data,
    repeated_lines,
    shard_table,
    warc_archives,
    word_pieces,
)

SCHEMA = "doc_id long, text string, source string, n_words string, row string, label string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a" if (i or 0) % 3 else "b", "x", "y", "z") for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, "word " * 30_000), (7, "x" * 50_000), (8, "é 日本 😀\n\n|"), (9, "One\x0b")]


def test_line_rules_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = ODD + [(100 + i, "".join(rng.choice(["a", "b", "cc.", " ", " ", "\n", "#", "|", "a b cc. "]) for _ in range(150))) for i in range(200)]
    got = {r.row.doc_id: r for r in line_rules.judge_lines(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_keep_clean_removes_failing_lines_only(spark):
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    docs = table(spark, [(1, prose + "\nHome | News | Sport | More"), (2, "\n".join(["a### b*** c$$$ d"] * 3) + "\n" + prose[:300]), (3, prose)])
    kept = {r.doc_id: r.text for r in line_rules.keep_clean(docs).collect()}
    assert kept == {1: prose, 3: prose}


def test_repeated_lines_match_brute_force(spark):
    rng, docs = random.Random(3), []
    for d in range(50):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list("abcdefghijklmnop"[: rng.randint(6, 16)])
            for _ in range(rng.randint(0, 3)):
                at, what = rng.randrange(len(words)), rng.random()
                words[at : at + (what < 0.7)] = [] if what < 0.3 else [rng.choice("xyz")]
            lines.append(" ".join(words))
        docs.append((d, "\n".join(lines)))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    lines = [((d, i), x.split(" ")) for d, text in docs for i, x in enumerate(text.split("\n"))]
    alike = lambda a, b: a == b or min(len(a), len(b)) >= repeated_lines.MIN_WORDS and distance(a, b) <= 1
    expected = {place for k, (place, x) in enumerate(lines) if any(alike(x, y) for _, y in lines[:k])}
    assert {(r.doc_id, r.line_no) for r in repeated_lines.find_repeats(table(spark, docs)).collect()} == expected
    odd = {r.doc_id: r.text for r in repeated_lines.remove_repeats(table(spark, ODD)).collect()}
    assert odd[1] is None and odd[4] == "one" and 5 not in odd and odd[3] == " \n\t "


def test_repeated_lines_of_rows_that_share_an_id_or_have_none(spark):
    line = "one two three four five six seven eight nine"
    texts = [(1, "first"), (None, "first\nalpha"), (None, "beta\ngamma"), (-7, "delta"), (-7, "delta"), (-7, "epsilon\ndelta")]
    texts += [(8, line), (8, line), (9, line.replace("five", "5") + "\nzeta")]
    kept = sorted((r.doc_id or 0, r.text) for r in repeated_lines.remove_repeats(table(spark, texts)).collect())
    assert [x for x in kept if x[0] != -7] == [(0, "alpha"), (0, "beta\ngamma"), (1, "first"), (8, line), (9, "zeta")]
    assert "\n".join(x for d, x in kept if d == -7).split("\n").count("delta") == 1 and any("epsilon" in x for _, x in kept)


def test_repeated_lines_move_little_text_between_tasks(spark, monkeypatch):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs())
    files = lambda: {p: p.stat().st_size for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data") if p.exists()}
    before, seen, stored = files(), {}, repeated_lines.stored

    def watched(*args):
        # Spark may delete a step's shuffle files soon after it.
        result = stored(*args)
        seen.update(files())
        return result

    monkeypatch.setattr(repeated_lines, "stored", watched)
    rng = random.Random(5)
    texts = [" ".join(f"{rng.getrandbits(48):x}" for _ in range(300)) for _ in range(1000)]
    docs = [*enumerate(texts), (1000, texts[7] + " more"), (None, texts[8].replace(" ", " other ", 1))]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {(r.doc_id, r.keep_doc_id) for r in repeated_lines.find_repeats(table(spark, docs)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert found == {(1000, 7), (None, 8)}
    assert 0 < sum(size for path, size in seen.items() if path not in before) < sum(map(len, texts)) / 4


def components_by_hand(texts, percent):
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    lowest = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {d: (len(sets[d]), lowest[d], lowest[d] == d) for d in sets}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_brute_force(spark, percent):
    rng, texts = random.Random(4), []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(60, 250))]
        for _ in range(rng.randint(1, 30)):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
            texts.append((100 + len(texts), " ".join(words)))
    texts += ODD
    got = {r.doc_id: r for r in near_duplicates.find_components(table(spark, texts), percent).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == components_by_hand(texts, percent)


def test_near_duplicates_are_found_in_nodes_that_stay_large(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", 4)
    rng, texts = random.Random(6), []
    for i in range(150):  # one template, mostly below the limit, and a closer copy of every third document
        words = [f"w{k}" for k in range(200)]
        for at in rng.sample(range(0, 200, 8), 4):
            words[at] = f"x{i}-{at}"
        texts.append((len(texts), " ".join(words)))
        if i % 3 == 0:
            words[100] = f"y{i}"
            texts.append((len(texts), " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_components(table(spark, texts)).collect()}
    assert got == components_by_hand(texts, 85)


def test_corpus_keeps_one_of_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    changed = words[:30] + ["x"] + words[31:70] + ["y"] + words[71:]  # 90 of 110 runs are shared
    kept = corpus_pipeline.near_duplicates(spark, table(spark, [(1, " ".join(words)), (2, " ".join(changed))]), "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_personal_data_spans_match_plain_patterns(spark):
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", ".5", "+1 (274) 555-2202", "4111 1111 1111 1111", "😀", " ", "@", "999.1.1.1", "-", "1", "%"]
    rng = random.Random(5)
    texts = [(100 + i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(500)] + ODD + [(50, "7" * 20_000)]
    got = {r.row.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
        return {
            "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15,
        }[kind]

    for doc_id, text in texts:
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert [tuple(x) for x in got[doc_id][kind]] == expected, (doc_id, kind)


def test_sanitise_masks_entities_and_words_that_reveal_them(spark):
    revealing = [(i, f"plain{i} words Zanzibar bob@example.org only{i}") for i in range(3)]
    docs = table(spark, revealing + [(10 + i, "plain words only") for i in range(40)] + [(99, None)])
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Zanzibar" not in clean[0] and "[EMAIL]" in clean[0] and "plain0 words" in clean[0]
    assert clean[10] == "plain words only" and clean[99] is None


def test_words_that_reveal_an_entity_go_from_texts_without_it(spark):
    texts = [(i, f"plain{i} words Zanzibar bob@example.org") for i in range(40)] + [(100 + i, f"plain words {i}") for i in range(400)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, [*texts, (None, "plain Zanzibar words"), (99, "")])).collect()}
    assert clean[None] == "plain  words" and clean[100] == "plain words 0" and clean[99] == ""


def test_copies_do_not_hide_words_that_reveal_an_entity(spark):
    texts = ["early Zanzibar bob@example.org", "late Zanzibar bob@example.org"] + ["noon Zanzibar bob@example.org"] * 200
    texts += [f"early late noon {i}" for i in range(400)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, list(enumerate(texts)))).collect()}
    assert clean[0] == "early  [EMAIL]" and clean[201] == "noon  [EMAIL]" and clean[202] == "early late noon 0"


def test_short_names_that_reveal_an_entity_are_removed(spark):
    texts = [f"{x} ip Kim 10.0.0.7 of" for x in ("early", "late", "noon")] + [f"early late noon of {i}" for i in range(400)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, list(enumerate(texts)))).collect()}
    assert clean[0] == "early   [IP] of" and clean[3] == "early late noon of 0"


def test_exact_copies(spark):
    texts = [(5, "a b"), (3, "ab"), (4, "a  b"), (2, "b a"), (1, None), (7, " "), (8, "é")]
    rows = exact_copies.digest_rows(table(spark, texts))
    groups = exact_copies.group_copies(rows)
    marked = exact_copies.mark_copies(rows, exact_copies.build_index(groups, 3), 3)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked.collect()} == {
        3: (4, 3, False), 4: (4, 3, True), 5: (4, 3, False), 2: (2, 1, True), 1: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True),
    }
    # Without the index, nothing is known of the texts in it.
    empty = exact_copies.build_index(groups.where("false"), 3)
    assert {r.doc_id: r.keep_id for r in exact_copies.mark_copies(rows.where("doc_id in (3, 5)"), empty, 3).collect()} == {3: 5, 5: 5}
    # Texts that an older index doesn't hold are grouped among themselves.
    old = exact_copies.build_index(exact_copies.group_copies(exact_copies.digest_rows(table(spark, [(100, "a b")]))), 3)
    later = exact_copies.mark_copies(exact_copies.digest_rows(table(spark, [(200, "ab"), (201, "new"), (202, "new")]), 1), old, 3)
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {200: (100, False), 201: (201, True), 202: (201, False)}


def test_exact_copies_of_two_loads_equal_one_run_over_both(spark):
    rng = random.Random(6)
    texts = [(i, "".join(rng.choice("ab ") for _ in range(rng.randint(0, 5)))) for i in range(300)]
    marked = lambda rows, groups: {
        r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(rows, exact_copies.build_index(groups, 2), 2).collect()
    }
    whole = exact_copies.digest_rows(table(spark, texts))
    # Both loads number their rows from 0.
    first, second = (exact_copies.digest_rows(table(spark, texts[half::2]), half) for half in (0, 1))
    groups = exact_copies.merge_groups(exact_copies.group_copies(first).union(exact_copies.group_copies(second)))
    assert marked(first, groups) | marked(second, groups) == marked(whole, exact_copies.group_copies(whole))


def test_word_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [(20, "Don't STOP<|endoftext|>ΑΣ İstanbul 42"), (21, "\x1c ½ ﬁ ǅ"), (22, "العربية हिन्दी")]
    library = word_pieces.load_pieces(path).library
    got = {r.doc_id: r for r in word_pieces.encode_texts(table(spark, texts), path).collect()}
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[doc_id].ids, got[doc_id].n_tokens) == (" ".join(map(str, ids)), len(ids))
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + [(100 + i, f"some words {i} " * (i % 90)) for i in range(300)]
    pieces = mixture_packing.pack(table(spark, texts), path).collect()
    library, by_doc, by_sequence = mixture_packing.load_tokens(path).library, defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts:
        own, at = sorted(by_doc[doc_id], key=lambda p: p.start), 0
        for p in own:
            assert p.start == at
            at += p.length
        assert at == own[0].doc_tokens == len(library.encode(text or "", add_special_tokens=False).ids) + 1
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        size = own[-1].offset + own[-1].length
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert size <= 2048 and size & (size - 1) == 0


def test_packing_holds_chosen_shares_until_a_source_runs_out(spark, monkeypatch):
    monkeypatch.setattr(mixture_packing, "WINDOW_TOKENS", 8 * 2048)
    monkeypatch.setattr(mixture_packing, "LANE_TOKENS", 32 * 2048)
    supply = {"a": 100, "b": 900, "c": 40, None: 20}
    rows = [(i, source, 0, 1024, 0, 1024) for i, source in enumerate(x for x, n in supply.items() for _ in range(n))]
    pieces = spark.createDataFrame(rows, mixture_packing._PIECES)
    placed = mixture_packing.serve_queues(pieces, {"a": 0.5, "b": 0.5, "absent": 0.2, "c": 0}).collect()
    windows = defaultdict(Counter)
    for p in placed:
        windows[p.window][p.source] += 1
        assert p.lane == p.window // 4
    assert len(placed) == len(rows) and len({p.lane for p in placed}) > 10
    for number, found in windows.items():
        if number < 12:  # a runs out in the window after these
            assert found == {"a": 8, "b": 8}
        elif 12 < number < 62:
            assert found == {"b": 16}
        elif number > 62:
            assert abs(found["c"] - 2 * found[None]) <= 2 and not found["b"]
    natural = defaultdict(Counter)
    for p in mixture_packing.serve_queues(pieces).collect():
        natural[p.window][p.source] += 1
    assert all(abs(found[x] - n * 16 / len(rows)) <= 1 for found in list(natural.values())[:-1] for x, n in supply.items())


def test_packed_pieces_hold_the_ids_of_their_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = dict(ODD)
    library = mixture_packing.load_tokens(path).library
    for p in mixture_packing.pack(table(spark, ODD), path, {"a": 0.9, "b": 0.1}).collect():
        ids = [*library.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 1][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_archives_round_trip_and_reject_damage(spark):
    long = "page " * 400
    pages = [(1, "http://a/x y\n", long), (2, None, long), (3, "http://b", None), (4, "http://c", "short"), (5, "http://d", "short"), (None, "http://e", long)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc_archives.write_archives(docs, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc_archives.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, 2000), 2: ("response", None, 2000), None: ("revisit", 2, 2000),
        3: ("response", None, 0), 4: ("response", None, 5), 5: ("response", None, 5),
    }
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest() and got[2].payload == long.encode()
    record = warc_archives.format_record(1, None, b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc_archives.parse_record(record.replace(b"payload\r", b"payloat\r"))
    with pytest.raises(ValueError):
        list(warc_archives.read_frames(warc_archives.write_archive([record])[:-3]))


def test_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    texts = [(20, "x " * 70 + "under the MIT-License! cc by nc"), (21, "a " * 100 + mit), (22, "plain text about a license"), *ODD]
    got = {r.doc_id: r for r in license_notices.find_licenses(table(spark, texts)).collect()}
    assert (got[20].n_base, got[20].first_word, got[20].last_word, got[20].base_labels, got[20].score) == (2, 70, 74, "cc-by-nc,mit", 1.0)
    assert got[21].base_labels == "" and got[21].labels == "mit" and 0.85 <= got[21].score < 1
    assert all(r.labels == "" and r.score == 0 for d, r in got.items() if d not in (20, 21))


def test_ordinary_archives_are_read_in_full(spark):
    def record(kind, name, block, *headers):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *headers, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # A made-up archive, as crawlers write them.
    page, http = b"<p>caf\xe9</p>", b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    kind = "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", "a", b"software: test\r\n", "Content-Type: application/warc-fields"),
        record("request", "b", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://example.org/", "Content-Type: application/http; msgtype=request"),
        record("response", "c", http + page, "WARC-Target-URI: http://example.org/", kind, f"WARC-Payload-Digest: sha1:{digest}"),
        record("response", "d", http + page, kind),
        record("revisit", "e", http, kind, "WARC-Refers-To: <urn:uuid:c>"),
    ]
    archives = spark.createDataFrame([("x.warc.zst", bytearray(b"".join(map(zstandard.compress, records))))], "name string, content binary")
    got = {r.record_id[-1]: r for r in warc_archives.read_archives(archives).collect()}
    assert {k: r.record_type for k, r in got.items()} == {"a": "warcinfo", "b": "request", "c": "response", "d": "response", "e": "revisit"}
    assert bytes(got["c"].payload) == page and got["c"].payload_digest == got["d"].payload_digest == hashlib.sha1(page).hexdigest()
    assert got["e"].refers_to_id == "urn:uuid:c" and got["e"].payload is None and {r.page_id for r in got.values()} == {None}
    with pytest.raises(ValueError):
        warc_archives.parse_record(records[2].replace(b"<p>", b"<b>"))
    assert warc_archives.read_archives(archives.where("false")).count() == 0


def test_each_license_notice_gives_its_own_label():
    index = license_notices.NoticeIndex(license_notices.NOTICES, {})
    words = {label: license_notices.plain_words(x) for label, x in license_notices.NOTICES.items()}
    for label, x in words.items():
        assert index.match(x) == {label: 1.0}
        for other, y in words.items():
            assert set(index.match([*x, b"or", *y])) == {label, other}, (label, other)


def test_license_blocks_match_every_window():
    rng = random.Random(8)
    index = license_notices.NoticeIndex({"one": "a b c d e f g", "two": "a b c d e f h", "long": " ".join(f"w{i % 45}" for i in range(60))}, {b"a": 5, b"b": 3})
    for _ in range(300):
        words = [rng.choice("aabbccddeeffghx").encode() for _ in range(40)] + [b"w%d" % i for i in range(45) if rng.random() < 0.9]
        expected = set()
        for label, own in index.notices.items():
            blocks = (own.intersection(words[i : i + index.width[label]]) for i in range(len(words)))
            if any(len(x) >= index.needed[label] and index.telling[label] <= x for x in blocks):
                expected.add(label)
        assert set(index.places(words)) == expected


def test_shards_are_even_and_mostly_stay(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = shard_table.fill_slots(names, 10_007), shard_table.fill_slots(names[:-1], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.25 * 10_007
    placed = shard_table.place(table(spark, [*ODD, (4, "again"), (None, "x")]), shards=names, slots=101)
    assert placed.count() == len(ODD) + 2 and placed.groupBy("row.doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()


def test_empty_tables(spark):
    path = os.environ["TOKENIZER_DIR"]
    none = table(spark, [(1, "x")]).where("doc_id < 0")
    for found in (
        line_rules.judge_lines(none), repeated_lines.remove_repeats(none), near_duplicates.keep_one_of_each(none), personal_data.sanitise(none),
        word_pieces.encode_texts(none, f"{path}/word_bpe_49k.json"), mixture_packing.pack(none, f"{path}/byte_bpe_50k.json"),
        license_notices.find_licenses(none), shard_table.place(none),
    ):
        assert found.count() == 0
