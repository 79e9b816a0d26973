"""Near-duplicates, personal data, licences, page texts and toxicity on small made-up rows."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.licenses import TEMPLATES, license_notices
from pluvio.llm.main_text import extract, fit_blocks, main_text
from pluvio.llm.pii import Judge, find_personal_data, fit_judge, labelled_candidates, redact
from pluvio.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicates
from pluvio.llm.toxicity import fit_toxicity, toxicity


def smallest_reachable(nodes, links):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (2, 1)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({*range(1, 41), *range(100, 130)}, [(a, b) for a, b in links if a])
    assert {row["node"]: row["component"] for row in found.collect()} == expected


@pytest.mark.parametrize("crowd", [1000, 4])
def test_close_links_join_all_close_fingerprints(spark, crowd):
    draw, prints = random.Random(6), set()
    for _ in range(6):
        center = draw.getrandbits(64)
        for _ in range(30):
            value = center
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            prints.add(value - (value >> 63 << 64))
    links = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = components(close_links(spark.createDataFrame([(p,) for p in prints], "fp long"), crowd=crowd))
    expected = smallest_reachable(prints, links)
    assert {p: p for p in prints} | {row["node"]: row["component"] for row in found.collect()} == expected


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(texts):
    for row in texts.collect():
        assert fingerprint((row["text"] or "").encode(), 3, 42) == plain_fingerprint(row["text"] or "")


def test_near_duplicates_keep_one_row_of_each_group(spark, texts):
    groups = near_duplicates(texts)
    assert groups.count() == texts.count()
    empty = groups.where("fingerprint = 0").collect()
    assert {row["component_id"] for row in empty} == {0}
    kept = drop_near_duplicates(texts)
    assert kept.columns == texts.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert len(ids) == groups.select("component_id").distinct().count()
    assert {0, 3, 4} <= set(ids)
    assert not {1, 2, 9, 10} & set(ids)
    assert near_duplicates(texts.limit(0)).count() == drop_near_duplicates(texts.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_formats_match_the_plain_patterns(spark, texts):
    # made-up personal data
    draw = random.Random(5)
    made = ["a@b.c_d@e.f.g@h.i", "😀 kim@mail.example 1.2.3.4.5.6.7.8 +1 (366) 555-9807", "0001.0.3.4 256.1.1.1", "é 4111 1111 1111 1111",
            "4" * 20_000] + ["".join(draw.choice("12 .-+()a@é40") for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(made, 50)), "doc_id long, text string").union(texts.select("doc_id", "text"))
    never = Judge([(1.0, -9.0)], 0.5)
    found = {row["doc_id"]: [tuple(span) for span in row["base"]] for row in find_personal_data(docs, never).collect()}
    for row in docs.collect():
        expected = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, row["text"] or "")
                    if passes(kind, m[0])]
        assert found[row["doc_id"]] == expected


def test_judged_candidates_and_redaction(spark):
    judge = fit_judge(labelled_candidates(spark))
    # made-up personal data
    rows = [(1, "call (366) 555-9807 today"), (2, "kim (at) mail (dot) example"), (3, "order 366 555 9807 shipped"), (4, None),
            (5, "kim@mail.example, 10.0.0.1, 4111 1111 1111 1111 and +1 (366) 555-9807")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    added = {row["doc_id"]: [tuple(s) for s in row["added"]] for row in find_personal_data(docs, judge).collect()}
    assert added == {1: [("number", 5, 19)], 2: [("address", 0, 27)], 3: [], 4: [], 5: []}
    assert [row["text"] for row in redact(docs, judge).orderBy("doc_id").collect()] == [
        "call [NUMBER] today", "[ADDRESS]", rows[2][1], None, "[EMAIL], [IP], [CARD] and [PHONE]"]


def test_cards_beside_other_numbers(spark):
    judge = fit_judge(labelled_candidates(spark))
    # made-up card numbers
    rows = [(1, "é 4465758382889437 4465758382889437, x"), (2, "2353820953013749 4845168114407329"), (3, "12 4111 1111 1111 1111 5500 0000 0000 0004"),
            (4, "2353820953013749 2353820953013749")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: ([*row["base"]], [tuple(s) for s in row["added"]]) for row in find_personal_data(docs, judge).collect()}
    assert found == {1: ([], [("card", 2, 18), ("card", 19, 35)]), 2: ([], [("card", 17, 33)]), 3: ([], [("card", 3, 22), ("card", 23, 42)]), 4: ([], [])}
    assert [row["text"] for row in redact(docs, judge).orderBy("doc_id").collect()] == [
        "é [CARD] [CARD], x", "2353820953013749 [CARD]", "12 [CARD] [CARD]", rows[3][1]]


def test_judge_is_right_on_held_out_candidates(spark):
    judge = fit_judge(labelled_candidates(spark, 3000))
    fresh = labelled_candidates(spark, 6000).where("id >= 3000")
    right = fresh.agg(F.avg((judge.accepts(F.col("match"), F.col("before")) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_license_notices(spark, texts):
    wrapped = TEMPLATES[2][1].replace(", ", ",\n")
    rows = [(1, "Intro\nReleased under the MIT license\nend"), (2, wrapped + "\n\nmore"), (3, "licensed under CC BY-NC 4.0"),
            (4, "The licence fee was released under protest."), (5, None)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n["license"] for n in row["notices"]] for row in found] == [["MIT"], ["MIT"], ["CC-BY-NC-4.0"], [], []]
    assert license_notices(texts).count() == texts.count()


def test_license_notices_wrapped_over_lines(spark):
    rows = [(1, "Released under the\nMIT License."), (2, "Intro to the tool\nReleased under the\nMIT License.\nUsage follows here"),
            (3, "one\n" + TEMPLATES[2][1].replace(", ", ",\n") + "\ntwo"), (4, "Released under\n\nprotest of the\nMIT faculty")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(n) for n in row["notices"]] for row in found] == [[(1.0, "MIT")]] * 3 + [[]]


def test_license_notices_among_other_words(spark):
    block = "/*\n * Tool by Kim, all of it.\n *\n * " + TEMPLATES[2][1].replace(", ", ",\n * \n# ") + "\n * and so on */ code"
    rows = [(1, "Copyright 2024 Kim. Released under the MIT License."), (2, block),
            (3, "See the notes. Licensed under the Apache License, Version 2.0. Some of it is released under the MIT license, says Kim.")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n["license"] for n in row["notices"]] for row in found] == [["MIT"], ["MIT"], ["Apache-2.0", "MIT"]]


def dice(a: str, b: str) -> float:
    pairs = [{*zip(words, words[1:], strict=False)} for words in (re.findall(r"[^\W_]+", t.lower()) for t in (a, b))]
    return 2 * len(pairs[0] & pairs[1]) / (len(pairs[0]) + len(pairs[1]))


def test_license_scores_match_brute_force(spark):
    draw = random.Random(9)
    rows = []
    for i in range(200):  # templates with words left out
        words = draw.choice(TEMPLATES)[1].split()
        rows.append((i, " ".join(w for w in words if draw.random() > 0.07)))
    found = {row["doc_id"]: row["notices"] for row in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        best = max(dice(text, wording) for _, wording in TEMPLATES)
        assert [round(n["score"], 9) for n in found[i]] == ([round(best, 9)] if best >= 0.8 else [])


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1><a href=/>home</a></header>
<div class="cookie-notice">We use cookies to make this site better for all of you.</div><main><article><header><h1>Title</h1></header>
<p>One &amp; two&nbsp;three <b>bold</b>
 text.<p>Short.</p><!-- note --><form><p>Subscribe now</p></form></article>
<section id="comments"><p>great post, I like this a lot and many more words</p></section></main><aside>side</aside><footer>foot</footer></body>"""


def test_main_text(spark):
    rule = fit_blocks(spark)
    assert extract(PAGE, rule) == "Title\nOne & two three bold text.\nShort."
    custom = "<article><p>one <svg-icon></svg-icon> two</p><p>three <template-card>four</template-card><svg>no</svg></p></article>"
    assert extract(custom, rule) == "one two\nthree four"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<a title='x>" * 500), (5, "<script>" + "x" * 100_000)], "id long, html string")
    assert odd.select(main_text(F.col("html"), rule)).count() == 5
    assert [row[0] for row in odd.where("id < 3").select(main_text(F.col("html"), rule)).collect()] == ["", ""]


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(2)
    plain = ["stone", "river", "paper", "green", "walks", "under", "often", "seven", "table", "cloud", "quiet", "music"]
    rows = []
    for i in range(900):  # made-up texts; "blorg" with any ending is the insult
        words = [draw.choice(plain) for _ in range(draw.randint(5, 60))]
        if i % 6 == 0:
            words[draw.randrange(len(words))] = "blorg" + draw.choice(["", "s", "ing", "ly"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 4 != 2").select("doc_id", "toxic"))
    scored = docs.where("doc_id % 4 = 2").select("toxic", toxicity(docs, machine).alias("score")).collect()
    right = sum((row["score"] >= 0.3) == bool(row["toxic"]) for row in scored)
    assert right >= 0.97 * len(scored)


def test_toxicity_without_labels(spark, texts):
    machine = fit_toxicity(texts, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [row[0] for row in texts.select(toxicity(texts, machine)).collect()]
    assert len(scores) == texts.count()
    assert all(0 <= score < 0.3 for score in scores)


def test_toxicity_of_two_harmless_words(spark):
    draw, rows = random.Random(4), []
    plain = ["stone", "river", "paper", "green", "walks", "under", "often", "seven", "table", "cloud", "quiet", "music"]
    for i in range(4000):  # made-up texts; only "blue" and "goat" together, or neither of them, are an insult
        first, second = draw.random() < 0.5, draw.random() < 0.5
        words = draw.sample(plain, 5) + ["blue"] * first + ["goat"] * second
        rows.append((i, " ".join(draw.sample(words, len(words))), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 4 != 2").select("doc_id", "toxic"))
    scored = docs.where("doc_id % 4 = 2").select("toxic", toxicity(docs, machine).alias("score")).collect()
    assert sum((row["score"] >= 0.5) == bool(row["toxic"]) for row in scored) >= 0.97 * len(scored)


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="has-sidebar"><main class="content has-sidebar"><p>one</p></main></body>', "one"),
    ('<article class="post comments-open"><p>one</p><div class="share-buttons">two</div></article>', "one"),
    ('<article><p>one <svg class="i"/> two</p><p>three</p></article>', "one two\nthree"),
    ("<article><p>" + "w " * 210 + "</p><p>one short line</p><p><a>a link</a></p></article>", "w " * 209 + "w\none short line\na link"),
    ("<article><ul><li><a>one</a></li><li><a>two</a></li><li><a>three</a></li></ul></article>", "one\ntwo\nthree"),
])
def test_main_text_keeps_whole_articles(spark, page, text):
    assert extract(page, fit_blocks(spark)) == text


def test_main_text_of_pages_laid_out_at_random(spark):
    rule, draw = fit_blocks(spark), random.Random(12)
    inline = ["{}", "<b>{}</b>", '<a href="/x?a=1&amp;b">{}</a>', "<!-- no -->{}", "{}<script>if (a < b) {{ no }}</script>", '{}<img alt="no>">',
              "<span class='nav-open'>{}</span>", "{}<svg><title>no</title></svg>"]
    asides = ["<nav>{}</nav>", '<div class="site-footer">{}</div>', "<aside class=x>{}</aside>", '<div id="comments"><article>{}</article></div>',
              '<section class="related-posts">{}</section>', "<form>{}</form>", '<div class="ad-slot top">{}</div>']
    articles = ["<article>{}</article>", '<main id="main" class="no-sidebar wide">{}</main>', '<article class="post has-comments"><div>{}</div></article>']

    def words() -> list[str]:
        return [draw.choice(["river", "été", "R&D", "5 < 6", "stone", "a"]) for _ in range(draw.choice([1, 2, 9, 40, 250]))]

    def marked(some: list[str]) -> str:
        escaped = [w.replace("&", "&amp;").replace("<", "&lt;").replace("é", "&eacute;") for w in some]
        return draw.choice([" ", "\n  "]).join(draw.choice(inline).format(w) if draw.random() < 0.3 else w for w in escaped)

    for _ in range(150):
        blocks, page = [], ""
        for _ in range(draw.randint(1, 8)):
            if draw.random() < 0.25:
                page += draw.choice(asides).format(f"<p>{marked(words())}</p>")
            else:
                blocks.append(words())
                page += draw.choice(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>"]).format(marked(blocks[-1]))
        around = [draw.choice(asides).format(f"<p>{marked(words())}</p>") for _ in range(2)]
        page = f"<html><body>{around[0]}{draw.choice(articles).format(page)}{around[1]}</body></html>"
        assert extract(page, rule) == "\n".join(" ".join(block) for block in blocks)


def test_phone_number_before_an_address(spark):
    # made-up phone number
    docs = spark.createDataFrame([(1, "+1 (366) 555-9807 10.20.30.40"), (2, "call 366 555 9807 12")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in find_personal_data(docs, fit_judge(labelled_candidates(spark))).collect()}
    assert [tuple(s) for s in found[1]["base"]] == [("ip", 18, 29)]
    assert [tuple(s) for s in found[1]["added"]] == [("number", 3, 17)]
    assert found[2]["added"][0]["start"] == 5


def test_many_spans_take_time_in_proportion(spark):
    judge = fit_judge(labelled_candidates(spark))
    # made-up addresses and numbers
    line = "kim@mail.example, (366) 555-9807 or call (366) 555-1234 "
    docs = spark.createDataFrame([(n, line * n) for n in (1, 5_000)], "doc_id long, text string")
    one, many = find_personal_data(docs, judge).orderBy("doc_id").collect()
    assert len(many["base"]) == 5_000 * len(one["base"])
    assert many["added"][-1]["end"] == one["added"][-1]["end"] + 4_999 * len(line)
