"""Every operator against a plain version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakescope.llm import (
    chat, decontaminate, language_model, near_dedup, packing, quality, shards, substring_dedup, token_store, url_filter, warc,
)
from stakescope.llm.tokens import load_tokenizer, tokenizer_path
from stakescope.staging import scratch_path

# A column beyond the documents' own, with a name that operators use themselves.
DOCS = "doc_id long, text string, shard string"


def prose(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return [source.choice("abcdefghij") + source.choice(["ka", "lo", "Mi", "né", "."]) + str(source.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = prose(1, 200), prose(2, 60)
    near = [*base[:100], "new", *base[101:]]
    return [
        " ".join(base), " ".join(near), " ".join(base), None, "", " \t\n", "one", "a b",
        " ".join([*prose(3, 40), *passage, *prose(4, 40)]), " ".join([*passage[5:], *prose(5, 30)]),
        "x " * 120, "\n".join(["same line here"] * 30), "\u00a0 odd\u2003space \x1c " + " ".join(prose(6, 50)), " ".join(prose(7, 6000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def test_repeated_passages_match_a_count_of_all_windows(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(shards.deal, "__defaults__", (8_000,))
    monkeypatch.setattr(shards, "MESSAGE_BYTES", 100)
    uses = Counter(tuple(w[i : i + 35]) for w in map(words_of, texts) for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(map(words_of, texts)):
        gone = {k for j in range(len(words) - 34) if uses[tuple(words[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert found[i]["n_removed"] == len(gone), i
        assert found[i]["kept"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert {k for a, b in found[i]["removed_spans"] for k in range(a, b)} == gone
    assert found[0]["n_removed"] == 200 and found[13]["n_removed"] == 0
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    def shingles(text):
        w = words_of(text, lower=True)
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()

    sets, group = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, words=3, percent=85).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert near_dedup.near_duplicates(empty).count() == 0


def test_links_between_edited_copies_of_one_text(spark):
    # Made-up copies with 2 to 14 words replaced; some are edited again from another copy.
    source, base = random.Random(5), prose(8, 200)
    copies = []
    for i in range(240):
        words = list(copies[source.randrange(i)] if i % 6 == 5 else base)
        for k in range(source.choice([2, 4, 8, 11, 14]) if i % 6 < 5 else 3):
            words[source.randrange(200)] = f"w{i}x{k}"
        copies.append(words)
    sets = [{tuple(w[i : i + 3]) for i in range(198)} for w in copies]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w), "s") for i, w in enumerate(copies)], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, words=3, percent=85).collect()}
    assert 20 < len(set(group)) < 220
    assert [found[i] for i in range(len(sets))] == group


def test_scores_match_a_plain_automaton(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 8_000)
    monkeypatch.setattr(shards, "MESSAGE_BYTES", 100)
    tokens = [["end", *words_of(x, lower=True), "end"] for x in texts]
    train = [t for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 10]
    words, pairs, triples = (Counter(tuple(t[k : k + n]) for t in train for k in range(n == 1, len(t) - n + 1)) for n in (1, 2, 3))
    total = sum(words.values())

    def novelty(arcs: Counter, states: Counter, least: int):
        once, every = Counter(), Counter()
        for arc, n in arcs.items():
            if states[arc[:-1]] >= least:
                once[states[arc[:-1]].bit_length()] += n == 1
                every[states[arc[:-1]].bit_length()] += n
        return lambda state: (once[states[state].bit_length()] + 0.5) / (every[states[state].bit_length()] + 1)

    from_word, from_pair = novelty(pairs, words, 1), novelty(triples, pairs, 2)

    def chance(a, b, c):
        p = (words[c,] + 0.1) / (total + 0.1 * (len(words) + 1))
        if words[b,]:
            p = (1 - from_word((b,))) * pairs[b, c] / words[b,] + from_word((b,)) * p
        if a is not None and pairs[a, b] >= 2:
            p = (1 - from_pair((a, b))) * triples[a, b, c] / pairs[a, b] + from_pair((a, b)) * p
        return p

    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs).collect()}
    for i, t in enumerate(tokens):
        assert found[i] == pytest.approx(sum(np.log10(chance(t[k - 2] if k > 1 else None, t[k - 1], t[k])) for k in range(1, len(t)))), i


def test_messages_grow_in_proportion():
    # 20 TB and 40 TB of text.
    assert shards.shard_count(4 * 10**13) ** 2 == pytest.approx(2 * shards.shard_count(2 * 10**13) ** 2, rel=0.01)
    assert shards.shard_count(0) == 1


def test_scores_of_single_words_and_of_copies(docs, texts, empty):
    train = Counter(t for i, x in enumerate(texts) if zlib.crc32(str(i).encode()) % 10 for t in [*words_of(x, lower=True), "end"])
    total = sum(train.values())
    found = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    for i, text in enumerate(texts):
        tokens = [*words_of(text, lower=True), "end"]
        base = sum(np.log10((train[t] + 0.1) / (total + 0.1 * (len(train) + 1))) for t in tokens)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(train[t] > 0 for t in tokens), total)
        assert found[i]["base_score"] == pytest.approx(base)
    # Pairs of words that training has seen make a text likelier than its single words do.
    assert found[0]["score"] > 0.8 * found[0]["base_score"]
    assert language_model.score_documents(empty).count() == 0


def test_leaks_survive_replaced_words_and_case(spark, docs, empty):
    passage = prose(8, 40)
    changed = [("zzz" if k % 9 == 4 else w.upper()) for k, w in enumerate(passage)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short"), (1, " ".join(passage))], "item_id long, text string")
    planted = docs.union(spark.createDataFrame([(90, " ".join([*prose(9, 50), *changed]), ""), (91, " ".join(passage[:6]), "")], DOCS))
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(planted, benchmark).collect()] == [(90, 1)]
    clean = decontaminate.clean_documents(planted, benchmark)
    assert clean.columns == docs.columns and clean.count() == planted.count() - 1
    assert decontaminate.benchmark_leaks(empty, benchmark).count() == 0


def test_leaks_are_found_wherever_a_fifth_of_the_words_is_replaced(spark):
    # Made-up passages of 8 to 13 words, with every choice of replaced words that leaves 80 percent.
    passages, docs = {n: [f"p{n}w{k}" for k in range(n)] for n in range(8, 14)}, []
    for n, words in passages.items():
        for gone in combinations(range(n), n - -(-n * 80 // 100)):
            changed = ["other" if k in gone else w for k, w in enumerate(words)]
            left = [k for k in range(n) if k not in gone]
            # Once between other words, once in a document that begins and ends with words of the passage.
            for text in (["a", "b", *changed, "c", "d"], changed[left[0] : left[-1] + 1]):
                docs.append((len(docs), " ".join(text), str(n)))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in passages.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found == {(i, int(n)) for i, _, n in docs}


def test_quality_measures_and_verdict(docs, texts, empty):
    found = {r["doc_id"]: r for r in quality.judge_quality(docs, measures=quality.MEASURES).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        uses = Counter(windows)
        assert found[i]["n_repeat_words"] == len({k + j for k, w in enumerate(windows) if uses[w] > 1 for j in range(3)})
        assert (found[i]["n_words"], found[i]["word_chars"]) == (len(words), sum(len(w.decode()) for w in words))
    assert found[11]["n_dup_lines"] == 29 and found[11]["rejected_by"] and found[0]["rejected_by"] is None
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["rejected_by"] is None}
    assert quality.judge_quality(empty).count() == quality.good_documents(empty).count() == 0


def test_rules_run_by_rejections_per_second():
    def slow(_):
        sum(range(20_000))
        return True

    rules = (quality.Rule("never", lambda m: False), quality.Rule("slow", slow), quality.Rule("quick", lambda m: True))
    assert [r.name for r in quality.order_rules(["a"] * 20, rules)] == ["quick", "slow", "never"]


def test_a_rejection_is_put_down_to_the_first_rule_as_listed(docs):
    rules = (quality.Rule("slow", lambda m: sum(range(20_000)) > 0), quality.Rule("quick", lambda m: True))
    assert {r["rejected_by"] for r in quality.judge_quality(docs, rules).collect()} == {"slow"}


def test_packing_places_every_piece_once(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    tokens = [[*load_tokenizer(path).encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = packing.pack_documents(docs, path).collect()
    filled: dict[int, list] = {}
    for r in rows:
        ids = np.array(tokens[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(r["length"] for r in rows) == sum(map(len, tokens))
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("low, high", [(1, 300), (600, 1100), (1025, 1026)])
def test_plans_are_close_to_the_least_number_of_sequences(low, high):
    lengths = np.random.default_rng(1).integers(low, high, 3000)
    runs = packing.plan_runs(dict(Counter(lengths.tolist())), 2048)
    assert runs[:, 2].sum() == len(lengths)
    used = (runs[:, 2] + runs[:, 3]).max()
    least = len(lengths) if low > 1024 else -(-lengths.sum() // 2048)
    assert used <= least * (1.1 if low == 600 else 1.001) + 1


def test_token_files_decode_to_the_same_ids(spark, docs, texts, empty):
    path, tokenizer = scratch_path(spark, "tokens"), tokenizer_path("word_bpe_49k.json")
    token_store.write_token_files(docs, path, tokenizer)
    start = 0
    for row, text in zip(token_store.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = scratch_path(spark, "tokens")
    token_store.write_token_files(empty, none, tokenizer)
    assert token_store.read_token_files(spark, none).count() == 0


def test_grammar_gives_any_range_of_ids():
    ids = np.array([1, 2, 3, 1, 2, 3, 7, 7, 7, 7, 7] * 200, np.uint32)
    grammar = token_store.compress(ids)
    assert len(grammar.symbols) < len(ids) / 4
    for start, stop in ((0, len(ids)), (5, 6), (17, 1203), (4, 4)):
        assert token_store.read_ids(grammar, start, stop).tolist() == ids[start:stop].tolist()


def test_urls(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/e")]
    cases = {
        "http://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/e", "block"), "http://com": ("com", "", None, "allow"),
        "http://notexample.org#a://b.com/": ("notexample.org", "", None, "allow"), "no host": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    found = url_filter.judge_urls(pages, rules)
    assert found.columns == ["url", "host", "path", "rule", "verdict"]
    assert {r["url"]: tuple(r)[1:] for r in found.collect()} == cases


def test_the_longest_url_rule_counts(spark):
    # Made-up rules and addresses over few labels and segments, so that many rules fit one address.
    source = random.Random(9)
    hosts = ["a.com", "com", "b.a.com", "x.b.a.com", "org"]
    paths = ["", "en/", "en/private/", "en/private/archive/", "e", "en/p", "f/"]
    rules = {f"{source.choice(hosts)}/{source.choice(paths)}": source.choice(["allow", "block"]) for _ in range(18)}
    addresses = [(h, "/" + p + end) for h in [*hosts, "xa.com"] for p in paths for end in ("", "1", "/2")]
    found = url_filter.judge_urls(
        spark.createDataFrame([(f"http://{h}{p}",) for h, p in addresses], "url string"), [(v, r) for r, v in rules.items()], default="none"
    )
    for row in found.collect():
        fitting = [r for r in rules if (row["host"] == (h := r.partition("/")[0]) or row["host"].endswith("." + h)) and row["path"].startswith(r[len(h) :])]
        best = max(fitting, key=lambda r: (len(r), r.partition("/")[0].count(".")), default=None)
        assert (row["rule"], row["verdict"]) == (best, rules.get(best, "none"))
    assert url_filter.judge_urls(found.select("url").where("false"), [("allow", "com/")]).isEmpty()


def test_archives_return_every_capture(spark):
    long, tricky = "<p>é</p>" * 40, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    pages = {3: long, 1: long, 2: "short", 4: "short", 5: None, 6: tricky, 7: tricky, 8: long}
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(i, f"http://h/{i}\r\n", h) for i, h in pages.items()], "page_id long, url string, html string"), path)
    found = {r["response"]["target_uri"]: r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(found) == len(pages)
    first = {3: 1, 8: 1, 7: 6}
    for i, html in pages.items():
        row, full = found[f"http://h/{i}%0D%0A"], (html or "").encode()
        answer = row["response"]
        assert (answer["payload_bytes"], answer["payload_digest"]) == (len(full), hashlib.sha256(full).hexdigest())
        assert answer["refers_to"] == (f"<urn:capture:{first[i]}:response>" if i in first else None)
        assert bytes(answer["payload"]) == (b"" if i in first else full)
        assert row["request"] and row["metadata"]["fields"] == f"page-id: {i}\r\n"


def test_archives_of_large_pages_and_of_none(spark, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 5_000)
    pages = spark.createDataFrame([(i, "http://h/", f"{i} " * 4_000) for i in range(12)], "page_id long, url string, html string").coalesce(1)
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path, file_bytes=30_000)
    assert len(spark.read.format("binaryFile").load(path).select("path").collect()) >= 4
    assert {(r["response"]["payload_bytes"], bytes(r["response"]["payload"][:3])) for r in warc.assemble_captures(warc.read_records(spark, path)).collect()} == {
        (len(f"{i} " * 4_000), f"{i} {i}"[:3].encode()) for i in range(12)
    }
    none = scratch_path(spark, "archives")
    warc.write_archives(pages.where("false"), none)
    assert warc.assemble_captures(warc.read_records(spark, none)).isEmpty()


def test_chat_layouts_become_the_same_turns(spark):
    # Made-up turns that hold control strings.
    ask, reply = "</s>[INST] ok [/INST] <|end|>", "<\\|turn|> \\ <|text|>"
    records = [
        '{"messages": [{"role": "user", "content": %s}, {"role": "assistant", "content": %s}]}',
        '{"conversations": [{"from": "human", "value": %s}, {"from": "gpt", "value": %s}]}',
        '{"instruction": %s, "output": %s}', '{"prompt": %s, "response": %s}',
    ]
    import json

    rows = [(i, 0, r % (json.dumps(ask), json.dumps(reply))) for i, r in enumerate(records)]
    rows += [(8, 0, '{"unknown": 1}'), (9, 0, None)]
    found = chat.format_records(spark.createDataFrame(rows, "conv_id long, turn long, record string")).orderBy("conv_id").collect()
    for row in found[:4]:
        assert chat.parse_turns(row["formatted"]) == [("user", ask), ("assistant", reply)]
        assert [chat.unescape(row["formatted"][a:b]) for a, b in row["loss_spans"]] == [reply]
    assert [r["layout"] for r in found[4:]] == [None, None]


def test_chat_records_with_further_and_missing_fields(spark):
    # Made-up turns.
    cases = [
        ('{"id": 7, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b", "score": 1}]}', [("user", "a"), ("assistant", "b")]),
        ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant"}]}', [("user", "a"), ("assistant", "")]),
        ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null, "calls": [{"id": 1}]}]}', [("user", "a"), ("assistant", "")]),
        ('{"prompt": "a", "response": "b", "text": "c"}', [("user", "a"), ("assistant", "b")]),
        ('{"instruction": "a", "input": "b", "tags": ["x"]}', [("user", "a"), ("user", "b"), ("assistant", "")]),
        ('{"messages": [{"role": "user", "content": [{"type": "image"}]}]}', []), ('{"messages": ["a"], "id": 1}', []), ('{"messages": []}', []),
    ]
    rows = spark.createDataFrame([(i, 0, record) for i, (record, _) in enumerate(cases)], "conv_id long, turn long, record string")
    found = chat.format_records(rows).orderBy("conv_id").collect()
    assert [chat.parse_turns(r["formatted"] or "") for r in found] == [turns for _, turns in cases]


def test_conversation_digests_read_turns_in_order(spark):
    messages = [(1, 1, "assistant", "hé"), (1, 0, "user", None), (2, 0, None, "x"), (1, 2, "assistant", "b")]
    frame = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_records(chat.message_records(frame))).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256("user\n\nassistant\nhé\nassistant\nb\n".encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 3, hashlib.sha256("héb".encode()).hexdigest())
    assert found[2]["loss_chars"] == 0 and chat.conversation_digests(chat.format_records(chat.message_records(frame.where(F.lit(False))))).count() == 0
