"""Surrogates, chat formatting, licences, page texts, vector search and the classifiers on small and odd rows."""

import html
import re

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.small import documents
from tidemark.llm import chat, jobs, licences, pages, personal_data
from tidemark.llm.vector_search import top_products

# Made-up personal data for the test.
PERSONAL = ["Mail ann.b7@mail3.example.com or ANN.B7@MAIL3.EXAMPLE.COM.", "Call +1 (389) 555-5010, card 4952 9359 0025 3052 or 4952935900253052!",
            'Key "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" from 169.122.221.182.', "Anna Berger met Иван Петров and Anna Berger.", "Nothing here, 12 and 3.5.", "", None]


def test_surrogates_keep_kind_format_and_identity(spark):
    df = documents(spark, list(enumerate(PERSONAL)))
    got = {r.doc_id: r for r in personal_data.replace_personal_data(df, "secret").collect()}
    assert len(got) == len(PERSONAL) and list(got[0].asDict()) == df.columns
    assert [got[i].text for i in (4, 5, 6)] == PERSONAL[4:]
    lower, upper = re.fullmatch(r"Mail ([a-z]{3}\.[a-z]\d@mail3\.example\.com) or ([A-Z]{3}\.[A-Z]\d@MAIL3\.EXAMPLE\.COM)\.", got[0].text).groups()
    assert lower.upper() == upper and lower != "ann.b7@mail3.example.com"
    spaced, plain = re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})!", got[1].text).groups()
    assert spaced.replace(" ", "") == plain != "4952935900253052"
    assert re.fullmatch(r'Key "[0-9a-f]{40}" from \d+\.\d+\.\d+\.\d+\.', got[2].text)
    first, other, again = re.fullmatch(r"(\w+ \w+) met (\w+ \w+) and (\w+ \w+)\.", got[3].text).groups()
    assert first == again and first.split()[0] in personal_data.GIVEN_NAMES["female", "latin"] and other.split()[0] in personal_data.GIVEN_NAMES["male", "cyrillic"]


def test_quick_check_misses_no_entity(spark):
    # Made-up numbers and keys, each the only entity of its text.
    alone = ["call +49 30 12 34 56, please", "key " + "ab1cd2ef" * 5, "KEY " + "ABCDEFAB" * 5, "at 1.2.3.4", "+1 (389) 555-5010", "(389) 555-5010", "4952 9359 0025 3052", "a@b.org", "Anna Berger"]
    df = documents(spark, list(enumerate(alone + [text for text in PERSONAL if text] + ["1 2 3", "v1.2"])))
    rows = df.select("text", personal_data.has_entity(df.text), df.text.rlike(personal_data.ENTITY)).collect()
    assert [r[0] for r in rows if r[1] != r[2]] == [] and all(r[1] for r in rows[:len(alone)])


def test_common_forms_of_numbers_and_names(spark):
    # Made-up telephone numbers and persons.
    phones = ["+33 1 23 45 67 89", "+33123456789", "+33.1.23.45.67.89", "+49 (0)30 123456", "+44 20 7946 0958", "+61 4 1234 5678", "+34 912 345 678", "+7 495 123-45-67",
              "01 23 45 67 89", "01.23.45.67.89", "0123456789", "030 123456", "030/1234567", "(030) 123456", "020 7946 0958", "389-555-5010", "389.555.5010", "612 34 56 78", "91 234 56 78"]
    people = ["Kevin Brown", "Jean-Pierre Dupont", "John F. Kennedy", "Johannes van der Berg", "Patrick O'Brien", "Ronald McDonald", "Сергей Иванов", "Sabine Müller-Schmidt"]
    rows = [f"Zz {entity}, end." for entity in phones + people] + ["tel: 5550 1234, end.", "Dear Mr. Zbigniew Kowalski, end.", "Frau Schmidt, end."]
    kept = ["From 2010 to 2020, 12 345 678 and 1.234.567,89.", "On 2024-01-15 at 10:30, 3 + 4 = 7.", "The Big House", "+5 points", "912 345 678 people"]
    got = {r.doc_id: r.text for r in personal_data.replace_personal_data(documents(spark, list(enumerate(rows + kept))), "k").collect()}
    for i, entity in enumerate(phones):
        assert re.sub("[0-9]", "0", got[i]) == re.sub("[0-9]", "0", rows[i]) and got[i] != rows[i], entity
    for i in range(len(phones), len(phones) + len(people)):
        assert re.fullmatch(r"Zz [\w]+ \w+, end\.", got[i]) and got[i] != rows[i], rows[i]
    assert re.fullmatch(r"tel: \d{4} \d{4}, end\.", got[len(rows) - 3]) and "5550 1234" not in got[len(rows) - 3]
    assert re.fullmatch(r"Dear Mr\. \w+ \w+, end\.", got[len(rows) - 2]) and "Kowalski" not in got[len(rows) - 2]
    assert re.fullmatch(r"Frau \w+, end\.", got[len(rows) - 1]) and "Schmidt" not in got[len(rows) - 1]
    assert [got[len(rows) + i] for i in range(len(kept))] == kept
    df = documents(spark, list(enumerate(rows + kept)))
    assert df.where(personal_data.has_entity(df.text) != df.text.rlike(personal_data.ENTITY)).isEmpty()


def test_surrogates_of_many_entities_are_distinct(spark):
    people = spark.range(4000).selectExpr("'address' as kind", "concat_ws('.', 10, id div 250, id % 250, 1) as identity").unionByName(
        spark.range(3000).selectExpr("'person' as kind", "concat('Anna N', id) as identity"))
    rows = personal_data.assign_surrogates(people, "k").collect()
    assert len(rows) == len({(r.kind, r.surrogate) for r in rows}) == 7000
    assert not {r.surrogate for r in rows} & {r.identity for r in rows}


def test_conversations_are_read_back(spark):
    # Made-up turns that hold the template's marks, escapes and odd values.
    rows = [(1, 0, "user", r"\### assistant: </turn> \1 \\0"), (1, 1, "assistant", "</turn>\n### x: "), (2, 0, "assistant", "early"), (2, None, None, None),
            (3, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 0, "system", ""), (4, 0, "a: b", ": ")]
    read = {r.conv_id: r for r in chat.read_formatted(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    turns = {i: [tuple(t) for t in r.turns] for i, r in read.items()}
    assert turns[1] == [(r[2], r[3]) for r in rows[:2]] and turns[2] == [("", ""), ("assistant", "early")] and turns[4] == [("a: b", ": ")]
    assert turns[3] == [("system", ""), ("user", "a"), ("assistant", "b")]
    assert [read[i].valid for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert [read[i].learned for i in (1, 2, 3)] == ["</turn>\n### x: ", "early", "b"]


def test_licences_in_other_spellings(spark):
    isc = next(text for name, text in licences.KNOWN if name == "ISC")
    rows = [(1, "Copyright (c) 2020 A. Author\n\n" + isc.upper().replace(",", " ,")), (2, "text\nreleased under the MIT licence\nmore"), (3, None), (4, ""), (5, "licence")]
    got = {r.doc_id: (r.whole_text, r.licences) for r in licences.scan_licences(documents(spark, rows)).collect()}
    assert got == {1: ("ISC", ["ISC"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_licences_under_any_holder_and_by_identifier(spark):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and "\n" in text)
    rows = [(1, "Copyright Jane Doe\n\n" + mit), (2, "Copyright: Doe & Sons\nAll rights reserved.\n" + mit), (3, "// SPDX-License-Identifier: MIT\nint x;"),
            (4, "x\n# SPDX-License-Identifier: GPL-2.0+\n"), (5, "x\n/* SPDX-License-Identifier: LGPL-2.1-or-later */"), (6, "SPDX-License-Identifier: none"),
            (7, "word " * 300_000 + "\nReleased under the MIT License.")]
    got = sorted((r.doc_id, r.whole_text, r.licences) for r in licences.scan_licences(documents(spark, rows)).collect())
    assert got == [(1, "MIT", ["MIT"]), (2, "MIT", ["MIT"]), (3, None, ["MIT"]), (4, None, ["GPL-2.0"]), (5, None, ["LGPL-2.1"]), (6, None, []), (7, None, ["MIT"])]
    assert licences.scan_licences(documents(spark, [])).count() == 0


def test_whole_licences_are_found(spark):
    whole = {path.stem: path.read_text(encoding="utf-8") for path in licences.TEXTS.glob("*.txt")}
    assert len(whole) == 16
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and "\n" in text)
    rows = [*whole.items(), ("MIT", "MIT License\n\nCopyright (c) 2020 A. Author\n\n" + mit), ("GPL-3.0", whole["GPL-3.0"].replace("https:", "http:")),
            ("GPL-2.0", whole["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
            ("Apache-2.0", whole["Apache-2.0"].split("   APPENDIX:")[0]), ("BSD-2-Clause", "BSD 2-Clause License\n\n" + whole["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* "))]
    got = {r.doc_id: r.whole_text for r in licences.scan_licences(documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect()}
    assert [got[i] for i in range(len(rows))] == [name.split("+")[0] for name, _ in rows]


def test_page_texts_hold_the_article_alone(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    got = {r.page_id: r.text for r in pages.extract_texts(table).collect()}
    for r in table.collect():
        article = re.search(r"<article>(.*?)(</article>|$)", r.html, re.DOTALL).group(1)
        blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", part)).split()) for part in re.split(r"</?(?:p|h1)>", article))
        assert got[r.page_id] == "\n".join(filter(None, blocks))
    odd = [(1, None, None), (2, "x", ""), (3, "http://h/1", "a <b"), (4, "http://h/2", "<div class='comments'><p>no</p></div><p>yes &eacute;<br>x<script>if(a<b){}</script>")]
    assert {r.page_id: r.text for r in pages.extract_texts(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()}[4] == "yes é x"


def page_texts(spark, bodies):
    rows = [(i, f"http://h.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return {r.page_id: r.text for r in pages.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_blocks_that_few_pages_have_stay(spark):
    plain = [f"<article><h1>Title {i}</h1><p>Text {i}</p></article>" for i in range(40)]
    rare = "<article><h1>T</h1><p>a</p><ul><li>b<li>c</ul><blockquote>d</blockquote><h2>e</h2><table><tr><td>f</table></article><div>no</div>"
    got = page_texts(spark, [*plain, rare, rare.replace("T", "U")])
    assert got[0] == "Title 0\nText 0" and got[40] == "T\na\nb\nc\nd\ne\nf" and got[41] == "U\na\nb\nc\nd\ne\nf"


def test_wrappers_tell_content_from_furniture(spark):
    notice = "<div class='zz'><p>We value your privacy</p></div>"
    bodies = [f"{notice}<div><p>Story {i}</p><p>More of {i}</p></div><div class='comments'>c{i}</div>" for i in range(8)]
    assert page_texts(spark, bodies) == {i: f"Story {i}\nMore of {i}" for i in range(8)}
    assert page_texts(spark, bodies[:1] * 8)[5] == "We value your privacy\nStory 0\nMore of 0"  # copies do not make a template
    layout = [f"<div class='sidebar-layout'><p>A long story {i}</p><div class='sidebar'>s{i}</div></div><p>{i} min</p>" for i in range(5)]
    assert page_texts(spark, layout) == {i: f"A long story {i}\n{i} min" for i in range(5)}
    for name in ("no-sidebar", "has-sidebar"):
        assert page_texts(spark, [f"<div class='{name}'><article><header><h1>T</h1></header><p>x</p></article></div>"]) == {0: "T\nx"}


@pytest.mark.parametrize(("page", "text"), [
    ("<p data-x=it's>He said</p><p>Don't go</p>", "He said\nDon't go"),
    ("<p>a</p><!--><p>b</p><!-- x --><p>c</p><!--->d<!-- <p>no</p> --!>", "a\nb\nc\nd"),
    ("<p title=\"5\" tall\">First text</p>", "First text"),
    ("<p title='a > b' alt=\"</p>\">x &lt;b&gt; y</p>", "x <b> y"),
    ("<article><p class='notice-period'>Three months</p><div class=cookie-notice>no</div></article>", "Three months"),
    ("<article><p>Short</p><div class='comments'><p>" + "A long answer. " * 50 + "</p></div></article>", "Short"),
    ("<main><p>Story</p><article class=comment><p>Nice</p></article></main>", "Story"),
    ("<article><p>Story</p><section><article><p>Nice</p></article></section></article>", "Story"),
    ("<article><h1>T</h1><article><p>Story</p></article></article>", "T\nStory"),
    ("<p>Story</p><div class=comments data-u=/x/><p>Nice</p></div>", "Story"),
    ("<div data-class=comments title='class=ad'>Story</div><div id=disqus_thread>no</div>", "Story"),
    ("<head><title>no</title><meta charset=utf-8><body><p class=notice>no<div>Story<svg/> goes</div> on", "Story goes\non"),
    ("<script>if (a<b) {'</p>'}</script ><title-card>Story</title-card><form>no</form>", "Story"),
    ("<form><article><div class=post-header><h1>T</h1></div>a < b</ >c<br/>d</article></form>", "T\na < bc d"),
    ("<ul><li>a<li><p>b<li>c</ul>" + "<div>" * 3000 + "deep", "a\nb\nc\ndeep"),
])
def test_pages_are_read_by_the_rules_of_html(page, text):
    assert pages.read_page(page) == text


def test_pages_without_rows_repeated_and_long(spark):
    schema = "page_id long, url string, html string, text int, host int, wrapper int"
    assert pages.extract_texts(spark.createDataFrame([], schema)).count() == 0
    long = "<article>" + "<p>word &amp; word</p>" * 50_000 + "</article>"
    rows = [(1, "http://h/", long, 1, 1, 1)] * 2 + [(None, None, "<p>x</p>", None, None, None)]
    got = sorted((r.page_id or 0, r.text) for r in pages.extract_texts(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, "x")] + [(1, "\n".join(["word & word"] * 50_000))] * 2


def test_top_products_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-90, 90, (150, 8)), np.tile(rng.integers(-90, 90, (1, 8)), (20, 1))])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + [(900, None)], "id long, vector array<long>")
    got = {(r.query, r["rank"]): (r.id, r.score) for r in top_products(df, df.id % 10 == 0, 5).collect()}
    for q in range(0, 170, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_classifiers_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    for job, label, least in ((jobs.toxicity_scores, "toxic", 0.97), (jobs.quality_scores, "quality", 0.95)):
        scored = job(spark, folder).where("held_out").join(jobs.read_table(spark, folder, "labels"), "doc_id").select("predicted", label).collect()
        assert np.mean([a == b for a, b in scored]) >= least
