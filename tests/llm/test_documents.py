"""The document operators on small rows against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from snapfolio.llm import license_scan, membership, quality, simhash, toxicity
from snapfolio.llm.components import connected_components
from snapfolio.llm.decontamination import MASKS, WINDOW, find_leaks, without_leaks
from snapfolio.llm.exact_dedup import exact_groups
from snapfolio.llm.language_id import fit_languages, identify
from snapfolio.llm.license_scan import scan_licenses
from snapfolio.llm.line_dedup import _lines, dedup_lines, first_passages
from snapfolio.llm.membership import bit_table, rows_among, with_possible
from snapfolio.llm.mixing import mix_sources, plan_mix, source_targets
from snapfolio.llm.text import present, word_count
from snapfolio.llm.token_counts import token_count
from snapfolio.llm.toxicity import fit_chain, predict_chain

# Extra columns carry names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, `starts` int, version string"


def table(spark, rows):
    """Documents from (doc_id, text[, lang[, source]])."""
    full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "r", 7, "v") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, n: int) -> str:
    """Invented text of n different-looking words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(3, 9))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "x"), (None, "no id"), (5, "same"), (5, "same"), (6, "é ß 漢字 🙂"), (7, "word " * 30_000)]


def test_exact_groups_match_grouping_in_python(spark):
    rows = ODD + [(10, "a b c"), (11, "ab c"), (12, "a  b\tc"), (13, "abc "), *[(100 + i, "hot\ntext") for i in range(300)]]
    got = exact_groups(table(spark, rows).repartition(7), fan_in=3).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is not None, i or 0, i))
    want = sorted(
        (str(i), str(min(g)[3]), len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for *_, i in g
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_first_passages_stay_and_later_ones_go(spark):
    lines = [f"{prose(i, 8)}.\n" for i in range(40)]
    passage = "".join(lines[:6])
    rows = [
        (3, lines[20] + passage + lines[21]),
        (1, lines[22] + passage + lines[23]),
        (2, passage + "in between.\n" + passage),
        (4, "".join(lines[24:30])),
        (5, "".join(lines[:2])),
        (6, "Yes. No. So. " * 3),
        (8, None),
        (9, ""),
    ]
    got = {r.row.doc_id: r for r in first_passages(table(spark, rows)).collect()}
    assert got[1].text == rows[1][1] and got[1].removed_lines == 0
    assert got[3].text == lines[20] + lines[21] and got[3].removed_lines == 6
    assert got[2].text == "in between.\n" and got[2].removed_lines == 12
    for i in (3, 4, 5, 6, 7):
        assert got[rows[i][0]].text == rows[i][1]
    kept = dedup_lines(table(spark, rows + ODD[4:8]))
    assert kept.columns == table(spark, rows).columns and kept.count() == len(rows) + 4


def test_passages_inside_running_text_go_too(spark):
    passage = " ".join(f"{prose(50 + i, 7)}." for i in range(8))
    rows = [(1, f"{prose(1, 9)} {passage} {prose(2, 9)}"), (2, f"{prose(3, 9)}. {passage} {prose(4, 9)}")]
    got = {r.row.doc_id: r.text for r in first_passages(table(spark, rows)).collect()}
    assert got[1] == rows[0][1]
    assert len(got[2].split()) < 30 and got[2].endswith(prose(4, 9))


def test_bit_table_knows_its_members_and_few_others(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("h"), (F.col("id") % 2 == 0).alias("member"))
    found = with_possible(hashes, "h", bit_table(hashes.where("member"), "h")).groupBy("member", "possible").count().collect()
    counts = {(r.member, r.possible): r["count"] for r in found}
    assert counts[True, True] == 100_000 and (True, False) not in counts and counts[False, True] < 300
    none = with_possible(hashes, "h", bit_table(hashes.limit(0), "h"))
    assert none.where("possible").isEmpty() and none.count() == 200_000


def test_removed_lines_equal_a_plain_search(spark):
    """Windows of whole tables of lines, some shared, against a dictionary of windows."""
    rng = random.Random(12)
    stock = [prose(100 + i, rng.randint(1, 9)) + rng.choice([". ", ", ", "\n"]) for i in range(60)]
    texts = [(1000 + i, "".join(stock[(start + k) % 60] for k in range(rng.randint(0, 12)))) for i, start in enumerate(rng.choices(range(60), k=40))]
    texts += ODD + [(2000, texts[3][1] * 2000), (2001, None)]
    seen, want = set(), {}
    for _, doc_id, text in sorted({(t[0] is not None, t[0] or 0, t[1] or "") for t in texts}):
        lines = re.split(r"(?<=\n)|(?<=[.!?,;:] )", text)
        keys = [tuple(line.strip(" \r\n") for line in lines[p : p + 3]) for p in range(len(lines) - 2)]
        covered = set()
        for p, key in enumerate(keys):
            covered |= {p, p + 1, p + 2} if key in seen else set()
            seen.add(key)
        kept, run = [], []
        for p in range(len(lines) + 1):
            if p in covered:
                run.append(lines[p])
                continue
            kept += run if len("".join(run)) < 80 else []
            run = []
            kept += lines[p : p + 1]
        want[doc_id] = "".join(kept)
    got = {r.row.doc_id or 0: r.text or "" for r in first_passages(table(spark, texts).repartition(6)).collect()}
    assert got == want


def test_texts_that_repeat_nothing_are_not_shuffled(spark, tmp_path):
    rows = [(i, "".join(f"{prose(1000 + 10 * i + k, 8)}.\n" for k in range(5))) for i in range(60)]
    table(spark, rows).repartition(3).withColumn("home", F.spark_partition_id()).write.parquet(str(tmp_path / "docs"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": str(1 << 30)}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = first_passages(spark.read.parquet(str(tmp_path / "docs")))
        places = found.select("row.home", F.spark_partition_id().alias("place")).distinct().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(places) == len({r.home for r in places}) == len({r.place for r in places}) == 3


def test_lines_end_at_marks_and_join_to_the_text(spark):
    texts = ["", "a", "a. ", "a.  ", "a. b", "\n\n", "a\r\n", "?. : x!\n;", " ", ", " * 50_000, "," * 300_000, "\u2028a\u0085", "1.5, 2"]
    got = {r.text: r.lines for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", _lines(F.col("text")).alias("lines")).collect()}
    assert got == {t: re.split(r"(?<=\n)|(?<=[.!?,;:] )", t) for t in texts}


def test_passages_of_short_lines_go_whole(spark):
    verse = "".join(f"{prose(100 + i, 2)},\n" for i in range(12))
    mixed = "".join(f"{prose(200 + i, 1 if 3 < i < 9 else 12)}.\n" for i in range(13))
    short = "".join(f"{prose(300 + i, 1)}.\n" for i in range(4))
    rows = [(1, verse + mixed + short)]
    rows += [(i, f"{prose(i, 9)}.\n{passage}{prose(10 + i, 9)}.\n") for i, passage in enumerate((verse, mixed, short), 2)]
    got = {r.row.doc_id: r for r in first_passages(table(spark, rows)).collect()}
    assert [got[i].removed_lines for i in (1, 2, 3, 4)] == [0, 12, 13, 0]
    assert got[2].text == f"{prose(2, 9)}.\n{prose(12, 9)}.\n" and got[4].text == rows[3][1]


@pytest.mark.parametrize("sizes", [{}, {"a": 10}, {"a": 100, "b": 1, "c": 5, None: 40}, {"a": 0, None: 0}, {f"s{i}": i * i for i in range(30)}])
def test_targets_share_all_words_by_weight_within_limits(spark, sizes):
    docs = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(docs, (5, 2, 1)).collect()}
    order = sorted((k for k in sizes if k is not None)) + [k for k in sizes if k is None]
    want, free, left = {}, {k: (5, 2, 1)[i % 3] for i, k in enumerate(order)}, float(sum(sizes.values()))
    while free:
        full = [k for k in free if 3 * sizes[k] <= left * free[k] / sum(free.values())]
        if not full:
            want |= {k: left * w / sum(free.values()) for k, w in free.items()}
            break
        level = sum(free.values())
        full = [k for k in full if 3 * sizes[k] <= left * free[k] / level]
        for k in full:
            want[k] = 3.0 * sizes[k]
            del free[k]
        left -= sum(want[k] for k in full)
    assert got == pytest.approx(want)


def test_mix_takes_words_near_each_target(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 3, 20, 90]), None, rng.choice(["hot"] * 6 + ["b", "c", None])) for i in range(600)]
    docs = table(spark, rows)
    plan = plan_mix(docs, word_count(present()), (5, 2, 1)).collect()
    assert len(plan) == len(rows) and all(0 <= r.copies <= 3 for r in plan)
    for source in {r[3] for r in rows}:
        own = [r for r in plan if r.row.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 90
    mixed = mix_sources(docs, word_count(present()), (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_token_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        "Hello  World's 12 été <|endoftext|>x <|STARTOFTEXT|> ...!!", "don't IT'LL we'd've", "ΑΣ ΟΔΟΣ. İstanbul ǅ", "é ́a",
        "a\x1cb \x1f c d​e　f", "<|startoftext|><|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaa", "漢字かな交じり文 🙂🙂", "x" * 3000, "1234567 3.14", *[prose(i, 60) for i in range(20)],
    ]
    rows = ODD + [(100 + i, t) for i, t in enumerate(texts)]
    got = table(spark, rows).select("text", token_count(file, F.col("text")).alias("n")).collect()
    library = Tokenizer.from_file(file)
    assert [r.n for r in got] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in got]


def test_leaks_are_found_with_words_replaced(spark):
    item = prose(1, 40).split()
    swapped = [w if i % 6 else "other" for i, w in enumerate(item)]
    rows = ODD + [
        (20, f"{prose(2, 50)} {' '.join(item).upper()}! {prose(3, 50)}"),
        (21, f"{prose(4, 50)} {' '.join(swapped)}"),
        (22, f"{prose(5, 50)} {' '.join(item[:9])} {prose(6, 50)}"),
        (23, prose(7, 300)),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, " ".join(item)), (5, prose(8, 30))], "item_id long, text string")
    docs = table(spark, rows)
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert sorted(got) == [(20, 1), (20, 4), (21, 1), (21, 4)]
    assert (got[20, 1].start, got[20, 1].same, got[20, 1].share) == (50, 40, 1.0)
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 2
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_masks_find_any_three_replaced_words():
    from itertools import combinations

    placed = [{s + i for i, m in enumerate(mask) if m == "1"} for mask in MASKS for s in range(WINDOW - len(mask) + 1)]
    assert all(any(p.isdisjoint(changed) for p in placed) for changed in combinations(range(WINDOW), 3))


def test_short_passages_are_found_with_a_fifth_of_their_words_replaced(spark):
    from itertools import combinations

    docs, want, items = [], set(), []
    for n in range(1, 15):
        words = prose(300 + n, n).split()
        items.append((n, " ".join(words)))
        for changed in combinations(range(n), n // 5):
            doc_id = 1000 * n + len(docs)
            docs.append((doc_id, f"{prose(7, 9)} {' '.join('other' if i in changed else w for i, w in enumerate(words))} {prose(8, 9)}"))
            want |= {(doc_id, n)} if n >= 3 else set()
    docs.append((1, prose(9, 500)))
    found = find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert find_leaks(table(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def roots(nodes, linked):
    """The smallest node that each one reaches, by search."""
    root = {}
    for n in sorted(nodes):
        todo = [n] if n not in root else []
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = n
                todo += linked(x)
    return root


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(200)] + [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)]
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    want = roots(near, near.__getitem__)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
@pytest.mark.parametrize("full_key", [4, 64])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, monkeypatch, max_bits, full_key):
    monkeypatch.setattr(simhash, "FULL_KEY", full_key)
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(40))}
    for center in sorted(prints)[:5]:
        for _ in range(40):
            x = center
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << bit
            prints.add(x)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    got = connected_components(simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "a long"), max_bits)).collect()
    want = roots(signed, lambda x: [y for y in signed if ((x ^ y) & (1 << 64) - 1).bit_count() <= max_bits])
    assert {r.node: r.root for r in got} == {n: r for n, r in want.items() if n != r}


def test_keys_of_few_fingerprints_are_not_sent_to_every_task(spark):
    prints = spark.createDataFrame([(x,) for x in range(10)], "a long")
    plan = simhash._under_shared_keys(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("max_bits", range(6))
def test_some_mask_leaves_out_all_bits_that_differ(max_bits):
    masks, rng = simhash.key_masks(max_bits), random.Random(max_bits)
    for _ in range(3000):
        differ = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bits)))
        assert any(not differ & mask for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= 23


def test_near_groups_of_documents(spark):
    text = prose(1, 400)
    rows = ODD + [(30, text), (31, text.upper()), (32, text.replace(" ", "\n")), (33, text + " more"), (34, prose(2, 400))]
    got = simhash.near_groups(table(spark, rows), 4, 4).collect()
    assert len(got) == len(rows)
    by_id = {r.row.doc_id: r for r in got}
    assert {by_id[i].component_id for i in (30, 31, 32, 33)} == {30} and by_id[34].component_id == 34
    assert [by_id[i].component_id for i in (1, 2, 3)] == [1, 1, 1] and by_id[1].fingerprint == 0
    assert sum(r.first for r in got) == len({r.component_id for r in got})
    words = text.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(397)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 397)
    assert by_id[30].fingerprint & (1 << 64) - 1 == want


def test_languages_are_told_on_unseen_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["tha", "ing", "ou", "er"], "bb": ["sch", "ung", "ei", "ö"], "cc": ["ción", "ll", "que", "os"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))

    learn = [(i, text(k), k) for i, k in enumerate(list(parts) * 30)] + [(900, None, "aa"), (901, "unlabelled", None), (902, "", "bb")]
    model = fit_languages(table(spark, learn), clusters=3)
    asked = [(i, text(k), k) for i, k in enumerate(list(parts) * 20)]
    got = table(spark, asked).select("lang", identify(model, F.col("text")).alias("told")).collect()
    assert all(r.told.lang == r.lang and 0 < r.told.score <= 1 for r in got)
    odd = table(spark, ODD + [(50, "12 !?")]).select("doc_id", identify(model, F.col("text")).alias("told")).collect()
    assert {r.doc_id for r in odd if r.told.lang == "und"} == {1, 2, 3, 50}
    none = fit_languages(table(spark, learn).limit(0))
    assert table(spark, ODD).select(identify(none, F.col("text")).alias("t")).where("t.lang = 'und'").count() == len(ODD)


def test_later_categories_use_earlier_ones(spark):
    # Invented insults; the second category needs the first.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        rude, threat = rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices([f"w{k}" for k in range(200)], k=30) + ["blorf!"] * rude + ["zugged"] * threat
        rng.shuffle(words)
        rows.append((" ".join(words), int(rude), int(rude and threat)))
    rows += [(None, 1, 1), ("no label", None, 0)]
    data = spark.createDataFrame(rows, "text string, rude int, severe int")
    chain = fit_chain(data.limit(600), ["rude", "severe"])
    got = data.select("*", predict_chain(chain, F.col("text")).alias("p")).collect()
    held_out = got[600:900]
    assert sum((r.p[0] >= 0.5) == r.rude for r in held_out) >= 295
    assert sum((r.p[1] >= 0.5) == r.severe for r in held_out) >= 285
    assert len(chain[1].earlier) == 1 and chain[1].earlier[0] > 0
    assert all(len(r.p) == 2 for r in table(spark, ODD).select(predict_chain(chain, F.col("text")).alias("p")).collect())


def test_perplexity_equals_the_formula(spark, monkeypatch):
    monkeypatch.setattr(quality, "_COMMON", 0.05)  # both ways to look up a weight are taken
    rng = random.Random(7)
    texts = [" ".join(rng.choices("a b c d e f".split(), [9, 5, 3, 2, 1, 1], k=rng.randint(1, 40))) for _ in range(80)]

    def pairs(text):
        words = re.sub("[0-9]", "0", (text or "").lower()).split()
        marked = ["<end>", *(f"{w} again" if i and w == words[i - 1] else w for i, w in enumerate(words)), "<end>"]
        return list(zip(marked, marked[1:])) if words else []

    seen = Counter(p for t in texts for p in pairs(t))
    cut = quality._discounts(Counter(seen.values()))
    total, left, follows = Counter(), Counter(), Counter()
    for (a, b), n in seen.items():
        total[a] += n
        left[a] += cut[min(n, 3) - 1]
        follows[b] += 1
    size = len(seen) + len(follows) + 1
    places = sum(seen.values())
    looks = {True: (places - len(texts)) / places, False: max(1 / (places + 1), 0.05)}

    def p(a, b):
        known = (seen[a, b] - cut[min(seen[a, b], 3) - 1]) / total[a] if seen[a, b] else 0
        look = 1 if b in follows or b == "<any other>" else looks[b.removesuffix(" again").isalpha()]
        return known + (left[a] / total[a] if total[a] else 1) * (follows[b] + 1) / size * look

    for a in total:  # all seen words and one never seen
        assert sum(p(a, b) for b in [*follows, "<any other>"]) == pytest.approx(1)
    model = quality.fit_kneser_ney(*[table(spark, list(enumerate(texts)))] * 2)
    more = [(90, "a 17 b"), (91, "never\u00a0seen A")] + [(100 + i, t) for i, t in enumerate(texts[:20])]
    for r in quality.perplexities(table(spark, ODD[:5] + ODD[7:] + more), model).collect():
        logs = [math.log(p(*x)) for x in pairs(r.row.text)]
        assert (r.perplexity is None) == (not logs)
        if logs:
            assert r.perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)))


def test_rare_words_of_a_small_language_are_known(spark):
    # One language has 30,000 words, each more frequent than any of the other's 200.
    large = [(i, " ".join(f"w{''.join(chr(97 + int(d)) for d in str(j))}" for j in range(i % 10 * 3000, i % 10 * 3000 + 3000)), "en") for i in range(60)]
    words = ["é" + w for w in prose(4, 200).split()]
    small = [(100 + i, " ".join(words[i % 5 * 40 : i % 5 * 40 + 40]), "fr") for i in range(10)]
    salad = (200, " ".join(random.Random(5).sample(words, 40)), "fr")
    docs = table(spark, large + small + [salad])
    model = quality.fit_kneser_ney(docs, docs.where("doc_id < 200"))
    got = {r.row.doc_id: r.perplexity for r in quality.perplexities(docs, model, ["doc_id"]).collect()}
    assert got[200] > 100 * max(got[100 + i] for i in range(10))


def test_quality_rejects_what_trusted_texts_never_look_like(spark):
    rng = random.Random(8)
    words = prose(3, 300).split()
    good = [(i, " ".join(rng.choices(words, k=60)) + ".", "en") for i in range(300)]
    bad = [(1000 + i, " | ".join(rng.choices(words, k=60)), "en") for i in range(20)] + [(1100, "same " * 80, "en"), (1101, None, "en")]
    trusted = spark.createDataFrame([(i,) for i in range(200)] + [(None,)], "doc_id long")
    got = {r.row.doc_id: r.accepted for r in quality.judge_quality(table(spark, good + bad), trusted).collect()}
    assert not any(got[b[0]] for b in bad)
    assert sum(got[g[0]] for g in good) >= 290
    lone = quality.judge_quality(table(spark, ODD), trusted.limit(0)).where("accepted").count()
    assert lone == len(ODD) - 3


def test_accepted_documents_are_whole_rows_with_their_repeats(spark):
    docs = table(spark, ODD + [(i, prose(i % 7, 40)) for i in range(100, 160)])
    trusted = docs.where("doc_id >= 130").select("doc_id")
    judged = quality.judge_quality(docs, trusted).where("accepted").select("row.*")
    kept = quality.accepted_documents(docs, trusted)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.exceptAll(judged).isEmpty() and judged.exceptAll(kept).isEmpty()
    assert quality.accepted_documents(docs.limit(0), trusted).isEmpty()


def test_rows_among_members_are_told_by_tables_that_are_too_small(spark, monkeypatch):
    monkeypatch.setattr(membership, "BLOCKS", 1)  # so small a table takes many strangers for members
    rows = spark.range(60_000).select(F.xxhash64("id").alias("h"), "id", F.lit("a long text").alias("text"))
    rows = rows.union(rows.where("id < 10"))
    members = rows.where("id % 3 = 0").select("h").distinct()
    for among, want in ((True, 20_004), (False, 40_006)):
        got = rows_among(rows, "h", members, among)
        assert got.columns == rows.columns
        assert got.count() == want and got.where((F.col("id") % 3 == 0) != among).isEmpty()


def test_rows_that_repeat_a_document_are_scored_as_one(spark):
    docs = table(spark, [(1, "one two three")] * 9 + [(2, "one two three")])
    got = quality.perplexities(docs, quality.fit_kneser_ney(docs, docs)).collect()
    assert len(got) == 10 and {r.words for r in got} == {4} and len({round(r.perplexity, 6) for r in got}) == 1


def smallest_hash(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.pmod(F.xxhash64("text"), F.lit(1_000_000))).first().text


def test_a_text_with_many_copies_does_not_fill_the_labelled_sample(spark, monkeypatch):
    texts = [prose(i, 5) for i in range(2000)]
    rows = [(t, i % 2) for i, t in enumerate(texts)] + [(smallest_hash(spark, texts), 1)] * 1500
    sizes, telling = [], toxicity._telling
    monkeypatch.setattr(toxicity, "_telling", lambda t, *a: sizes.append(t.count()) or telling(t, *a))
    fit_chain(spark.createDataFrame(rows, "text string, bad int"), ["bad"], most_rows=200)
    assert 100 < sizes[0] < 300


def test_a_text_with_many_copies_does_not_make_up_a_language(spark):
    texts = [prose(i, 30) for i in range(40)]
    copied = spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64("text")).first().text
    once = fit_languages(spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string"), per_language=20)
    often = fit_languages(spark.createDataFrame([(t, "xx") for t in texts + [copied] * 50], "text string, lang string"), per_language=20)
    assert len(often.centroids) == len(once.centroids) > 1


def test_licenses_are_found_with_their_place(spark):
    rows = ODD + [
        (40, f"{prose(1, 12)}\nReleased under the MIT License.\n{prose(2, 5)}"),
        (41, "This work is now licensed under GNU General Public License, version 3. All rights reserved."),
        (42, "Licensed under CC BY-NC 4.0."),
        (43, "The licence of the driver was reserved under all rights."),
    ]
    got = sorted(tuple(r) for r in scan_licenses(table(spark, rows)).collect())
    assert got[0] == (40, "MIT", 1.0, 12, 16)
    assert [(g[0], g[1]) for g in got[1:]] == [(41, "Copyright-Notice"), (41, "GPL-3.0"), (42, "CC-BY-NC-4.0")]
    assert got[2][2] == pytest.approx(11 / 12)


def test_headers_variants_and_whole_licenses_are_told_apart(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation{} version {} of the License"
    rows = {
        "GPL-2.0": header.format("General", "; either", 2),
        "LGPL-2.1": header.format("Lesser General", "; either", 2.1),
        "AGPL-3.0": header.format("Affero General", ", either", 3),
        "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    } | {name: f"{prose(1, 20)}\n{text}\n{prose(2, 20)}" for name, text in license_scan.TEXTS.items()}
    rows = [*rows.items(), ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1")]
    got = defaultdict(list)
    for r in scan_licenses(table(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect():
        got[r.doc_id].append((r.last_word - r.first_word, r.license))
    assert [max(got[i], default=(0, None))[1] for i in range(len(rows))] == [name for name, _ in rows]
    assert max(got[4])[0] > 900  # the whole text, not a sentence of it


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_edited_whole_licenses_are_found_by_alignment(spark):
    words = {name: license_scan.words_of(text) for name, text in license_scan.TEXTS.items()}

    def edited(name: str, every: int) -> list[str]:  # never the first word or the last
        return [f"edit{'x' * (i % 7)}" if i % every == every // 2 and i + 1 < len(words[name]) else w for i, w in enumerate(words[name])]

    around = prose(1, 20).split(), prose(2, 20).split()
    mit, gpl, isc = edited("MIT", 6), edited("GPL-3.0", 10), edited("ISC", 8)
    added = [*words["Apache-2.0"][:700], *prose(3, 90).split(), *words["Apache-2.0"][760:]]  # one paragraph for another
    twice = [*words["MIT"], *around[0], *words["MIT"]]
    far = [*prose(4, 30_000).split(), *isc]
    cases = [("MIT", mit), ("GPL-3.0", gpl), ("Apache-2.0", added), ("MIT", twice), ("ISC", far)]
    rows = [(i, " ".join([*around[0], *text, *around[1]])) for i, (_, text) in enumerate(cases)]
    got = defaultdict(list)
    for r in scan_licenses(table(spark, rows)).collect():
        got[r.doc_id].append((r.license, r.first_word, r.last_word, r.coverage))
    n = len(words["MIT"])
    assert [g[:3] for g in got[0]] == [("MIT", 20, 19 + n)]
    assert [g[:3] for g in got[1]] == [("GPL-3.0", 20, 19 + len(gpl))]
    assert [g[:3] for g in got[2]] == [("Apache-2.0", 20, 19 + len(added))]
    assert sorted(g[:3] for g in got[3]) == [("MIT", 20, 19 + n), ("MIT", 40 + n, 39 + 2 * n)]
    assert [g[:3] for g in got[4]] == [("ISC", 30_020, 19 + len(far))]
    for (name, text), i in ((cases[0], 0), (cases[2], 2)):
        whole = common_words(words[name], text) / len(words[name])
        assert whole - 0.02 <= got[i][0][3] <= whole


def test_operators_take_an_empty_table(spark):
    none = table(spark, [])
    assert exact_groups(none).count() == first_passages(none).count() == scan_licenses(none).count() == 0
    assert simhash.near_groups(none).count() == mix_sources(none, word_count(present()), (1,)).count() == 0
    assert quality.judge_quality(none, none.select("doc_id")).count() == 0
    chain = fit_chain(none.select("text", F.lit(1).alias("bad")), ["bad"])
    assert none.select(predict_chain(chain, F.col("text"))).count() == 0
