"""Main text, archives and tool calls.  All pages and chats are made up."""

from __future__ import annotations

import hashlib
import json
import math
import random
from collections import Counter

from lexitrace.llm import site_style, tool_calls, warc

PAGES = "page_id long, url string, html string, text int"


def test_main_text_leaves_out_what_is_not_the_article():
    html = (
        "<html><head><title>t</title></head><body><header>Top</header><nav>Menu</nav><article><header><h1>Title &amp; more</h1></header>"
        "<p>One <b>two</b>\n  three<br>four<p>Five<script>var a = '</p>';</script> six<div class='ad'>Buy</div><form>Mail</form>"
        "<ul><li>a<li>b</ul></article><div id=comments><p>First!</p></div><footer>End"
    )
    assert [b.text for b in site_style.candidates(site_style.page_blocks(html))] == ["Title & more", "One two three four", "Five six", "a", "b"]


def test_text_that_a_site_repeats_is_removed(frame):
    html = "<body><div class=x1>Welcome to us</div><div class=x2><p>Own text {} here</p></div><div>Bye</div>"
    rows = [(i, f"http://a.b/{i}", html.format(i), 0) for i in range(9)] + [(50, None, None, None), (51, "?", "", 1)]
    found = {r.page_id: r.text for r in site_style.extract_main_text(frame(rows, PAGES)).collect()}
    assert found == {i: f"Own text {i} here" for i in range(9)} | {50: "", 51: ""}
    assert site_style.extract_main_text(frame([], PAGES)).count() == 0


def test_text_that_a_site_repeats_inside_its_articles_is_removed(frame):
    html = "<body><article><h1>Title {0}</h1><p>Own text {0}</p><p>Join our letter</p><div>Thanks for reading</div><p>Shared by {1}</p></article>"
    rows = [(i, f"http://a.b/{i}", html.format(i, i // 2), 0) for i in range(12)]
    found = {r.page_id: r.text for r in site_style.extract_main_text(frame(rows, PAGES)).collect()}
    assert found == {i: f"Title {i}\nOwn text {i}\nShared by {i // 2}" for i in range(12)}


def test_names_alone_do_not_cut_what_is_the_pages_own(frame):
    teaser = "<body><div class=menu><a href=x>Home</a></div><div><p>The report of day {0}.</p></div><div class=story-teaser>Read {0} next</div>"
    marked = (
        "<body><header>Daily</header><h1>Headline {0}</h1><article><p>Text {0}</p><p class=share-price>Shares rose by {0}</p>"
        "<section class=related-work>Others found {0}</section><div class='ad-box'>Buy {0}</div></article><div><a href=y>Link {0}</a></div>"
    )
    kept = {
        teaser: "The report of day {0}.\nRead {0} next",
        marked: "Headline {0}\nText {0}\nShares rose by {0}\nOthers found {0}",
    }
    for many in (1, 12):
        rows = [(100 * k + i, f"http://s{k}.org/{i}", html.format(i), 0) for k, html in enumerate(kept) for i in range(many)]
        found = {r.page_id: r.text for r in site_style.extract_main_text(frame(rows, PAGES)).collect()}
        assert found == {100 * k + i: text.format(i) for k, text in enumerate(kept.values()) for i in range(many)}


def plain_site(pages):
    """Importance of every text of a site's pages by plain counting: (path, text) to number."""
    blocks = [site_style.page_blocks(html) for html in pages]
    scores = {}
    for path in {b.path for page in blocks for b in page}:
        on = [[b for b in page if b.path == path] for page in blocks]
        on = [page for page in on if page]
        layouts, base = Counter(map(len, on)), math.log(len(on)) if len(on) >= site_style.MIN_PAGES else None
        entropy = -sum(n / len(on) * math.log(n / len(on)) for n in layouts.values()) / base if base else 1
        against = sum(sum(b.against for b in page) / len(page) for page in on) / len(on)
        texts = Counter(t for page in on for t in {b.text for b in page})
        most = 0.8 + 0.2 * entropy - against
        own = {t: most - (0.8 * math.log(n) / base if base else 0) for t, n in texts.items()}
        branch = most if on[0][0].article else min(most, sum(own.values()) / len(own))
        scores |= {(path, t): min(score, branch) for t, score in own.items()}
    return ["\n".join(b.text for b in page if scores[b.path, b.text] >= site_style.MIN_IMPORTANCE) for page in blocks]


def test_tree_equals_plain_counting(frame):
    rng = random.Random(6)
    pick = lambda *texts: rng.choice(texts)
    pages = []
    for i in range(40):
        boxes = [f"<p>{pick('Own', 'Thanks', 'Join us')} {pick(i, i // 9, '')}</p>" for _ in range(rng.randrange(1, 6))]
        boxes += [f"<div class='{pick('x', 'share-info', 'teaser')}'>{pick('News', 'Weather', f'Words {i}')}</div>" for _ in range(2)]
        around = pick("<article>{}</article><div>Imprint</div>", "<div>{}</div><ul><li><a href=/>Home</a></li></ul>")
        pages.append("<body>" + around.format("".join(boxes)))
    pages = list(dict.fromkeys(pages))
    found = site_style.extract_main_text(frame([(i, "http://one.site/", html, 0) for i, html in enumerate(pages)], PAGES)).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(plain_site(pages)))
    assert len({r.text for r in found}) > 5


def test_archives_hold_every_payload_once(spark, frame):
    long, other = "é" * 600, "z" * 999
    rows = [(1, "http://a/1", long, 0), (7, "http://a/7", long, 0), (3, None, long, 0), (4, "u\r\nv", other, 0), (5, "u", other, 0), (6, "u", None, 0)]
    folder = warc.archive_folder(spark)
    warc.archive_pages(frame(rows, PAGES), folder)
    found = {int(r.record_id): r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", "7"), 3: ("revisit", "7"), 7: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[page_id].payload == (None if page_id in (1, 3) else payload)
    only = warc.read_archives(spark, folder).where("record_type = 'revisit'")
    assert only.count() == 2 and warc.read_archives(spark, folder, payload=False).where("payload IS NOT NULL").count() == 0


SCHEMA = {"find": {"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
TURNS = "conv_id long, turn long, text string, tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string, depth int"


def test_tool_calls_are_linked_checked_and_ordered(frame):
    call = lambda i, arguments, name="find": (i, name, json.dumps(arguments) if isinstance(arguments, dict) else arguments)
    rows = [
        (1, 0, "", [call("b", {"q": "${a}", "n": 1}), call("a", {"n": True, "q": "x"})], None, 1),
        (1, 1, "found é", None, "a", 1),
        (1, 2, "", [call("c", {"q": "${b}"}), call("d", {"q": "${e}"}), call("e", {"q": "${d}"})], None, 1),
        (1, 3, "late", None, "a", 1),
        (2, 0, None, [call("a", "{broken"), call("z", {}, "other"), call(None, {})], None, None),
        (None, None, None, None, None, None),
    ]
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(frame(rows, TURNS), SCHEMA).collect()}
    assert {k[1]: r.depth for k, r in found.items() if k[0] == 1} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert found[1, "a"].errors == ["arguments.n: not of type integer"] and found[1, "b"].errors == []
    assert found[1, "a"].record == '{"arguments":{"n":true,"q":"x"},"id":"a","name":"find","result":"found é"}'
    assert found[2, "a"].errors == ["arguments: not JSON"] and found[2, "z"].errors == ["name: unknown tool"]
    assert len(found) == 7 and found[1, "c"].result_turn is None
    assert tool_calls.link_tool_calls(frame([], TURNS), SCHEMA).count() == 0


def test_unusual_arguments_are_reported_not_raised():
    # The cut-off emoji, the endless nesting and the numbers are made up.
    schemas = {"find": {"type": "object", "properties": {"q": {"type": ["string", "null"]}}}}

    def described(arguments):
        return tool_calls.describe_call("find", "a", arguments, None, schemas)

    errors, record = described('{"q": "cut \\ud83d"}')
    assert errors == [] and json.loads(record)["arguments"] == {"q": "cut \ufffd"} and record.encode()
    assert json.loads(described('{"q": "\\ud83d\\ude00"}')[1])["arguments"] == {"q": "\U0001f600"}
    assert described('{"q": null}')[0] == [] and described('{"q": 1}')[0] == ["arguments.q: not of type string or null"]
    for text in ('{"q": NaN}', '{"q": 1e999}', "{"):
        errors, record = described(text)
        assert errors[-1] == "arguments: not JSON" and json.loads(record)["arguments"] == text
    deep = "[" * 200_000 + "]" * 200_000
    errors, record = described(deep)
    assert errors == ["arguments: nested too deeply"] and json.loads(record)["arguments"] == deep


def test_depths_of_long_chains_branches_and_cycles(frame):
    uses = [(1, str(i), str(i - 1)) for i in range(1, 1001)]
    uses += [(2, "a", "b"), (2, "a", "c"), (2, "c", "b"), (2, "b", "z"), (2, "d", "a"), (2, "d", "z"), (2, "d", "c")]
    uses += [(3, "x", "y"), (3, "y", "w"), (3, "w", "x"), (3, "behind", "x"), (3, "free", "z"), (3, "self", "self")]
    found = {(r.conv_id, r.call_id): r.depth for r in tool_calls.call_depths(frame(uses, "conv_id long, call_id string, used string")).collect()}
    expected = {(1, str(i)): i for i in range(1, 1001)}
    assert found == expected | {(2, "b"): 1, (2, "c"): 2, (2, "a"): 3, (2, "d"): 4, (3, "free"): 1}
