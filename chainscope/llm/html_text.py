"""Main text of web pages, by a graphical model over the tree of the page.

Each block element and each run of text in one is a node with a hidden state: main text,
boilerplate, or a wrapper around both. A node's tag, the words of its class and id, and the form
of its text speak for one state or another, and potentials between parent and child say which
states go together: what is inside a comment section is not main text, however much it reads like
it. Messages passed up the tree and down again give the exact marginal of every node, and the
runs of text whose marginal for main text is largest are kept, in page order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser
from math import prod

from pyspark.sql import DataFrame

from chainscope.llm.labelled_pages import LABEL, labelled_pages
from chainscope.llm.texts import map_texts

MAIN, BOILERPLATE, MIXED = range(3)
STATES = {"yes": MAIN, "no": BOILERPLATE, "mixed": MIXED}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas select button textarea title".split())
#: Elements that may stand in the head; anything else ends it.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = frozenset("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
#: Elements that end when one of these begins, unless one of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element, or (with `text`) a run of text in one. `parent` comes before it in the
    page's list of nodes."""

    parent: int
    features: tuple[str, ...]
    label: int
    text: str | None = None


def name_parts(value: str) -> set[str]:
    """The words of a class or id, in lower case and without a plural s."""
    return {part.lower().rstrip("s") for part in NAME_PART.findall(value) if len(part) > 1}


class PageTree(HTMLParser):
    """Reads a page into nodes. Elements left open end where HTML ends them; a closing tag without
    its opening one is passed over."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, (), MIXED)]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unseen = 0
        self.links = 0
        self.run: list[str] = []
        self.linked = 0
        self.feed(page)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            share = self.linked / sum(map(len, self.run))
            words = text.count(" ") + 1
            form = ("linked" if share > 0.6 else "partly linked" if share > 0.2 else "plain",
                    f"words {min(words.bit_length(), 6)}", "ends" if text[-1] in ".!?:;\"'”»)" else "open")
            parent = self.open[-1][1]
            self.nodes.append(Node(parent, ("text " + ", ".join(form),), self.nodes[parent].label, text))
        self.run, self.linked = [], 0

    def end_head(self) -> None:
        """Close a head left open, once something of the page itself begins directly in it."""
        if self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.end_open({"head"}, {"template"})
        elif tag not in HEAD_CONTENT:
            self.end_head()
        if tag in VOID:
            if tag == "br":
                self.run.append(" ")
            elif tag == "hr":
                self.end_run()
            return
        if tag in BLOCKS:
            self.end_run()
            if tag in ENDS:
                self.end_open(*ENDS[tag])
            if self.open[-1][0] == "p" or any(name == "p" for name, _ in self.open[-4:]):
                self.end_open({"p"}, BLOCKS - {"p"})
            self.open.append((tag, len(self.nodes)))
            values = {name: value or "" for name, value in attributes}
            words = set().union(*(name_parts(values.get(a, "")) for a in ("class", "id", "role", "itemprop")))
            parent = self.open[-2][1]
            label = STATES.get(values.get(LABEL), self.nodes[parent].label)
            self.nodes.append(Node(parent, (f"<{tag}>", *sorted(words)), label))
        else:
            self.open.append((tag, self.open[-1][1]))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def end_open(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of `tags`, if none of `within` lies inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.close_from(at)
                return
            if self.open[at][0] in within:
                return

    def close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_run()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.close_from(at)
                return
            # An inline element does not end outside the block it is in.
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.run.append(data)
            self.linked += len(data) if self.links else 0


@dataclass(frozen=True)
class ContentModel:
    """`between[kind][parent state][state]` for elements (0) and runs of text (1); `evidence` has
    the likelihood of each state for a feature, relative to the others."""

    between: tuple
    evidence: dict[str, tuple[float, float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """For each node the probability that it is main text."""
        known = self.evidence
        up = [[prod(known[f][s] for f in n.features if f in known) for s in range(3)] for n in nodes]
        sent = [[1.0] * 3 for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            table, own = self.between[nodes[i].text is not None], up[i]
            message = [row[0] * own[0] + row[1] * own[1] + row[2] * own[2] for row in table]
            scale = 1 / sum(message)
            sent[i] = message = [m * scale for m in message]
            above = up[nodes[i].parent]
            total = sum(above[s] * message[s] for s in range(3))
            for s in range(3):
                above[s] *= message[s] / total
        whole = [up[0]]
        for i in range(1, len(nodes)):
            table, message, above = self.between[nodes[i].text is not None], sent[i], whole[nodes[i].parent]
            rest = [above[s] / message[s] for s in range(3)]
            belief = [up[i][t] * sum(rest[s] * table[s][t] for s in range(3)) for t in range(3)]
            scale = 1 / sum(belief)
            whole.append([b * scale for b in belief])
        return [b[MAIN] for b in whole]

    def main_text(self, page: str | None) -> str:
        """The runs of main text, with an empty line between."""
        nodes = PageTree(page or "").nodes
        return "\n\n".join(n.text for n, p in zip(nodes, self.marginals(nodes)) if n.text is not None and p >= 0.5)


def train_content_model(pages: Iterable[str], smoothing: float = 0.5) -> ContentModel:
    """Learn the potentials by counting in labelled pages (see `labelled_pages`)."""
    pairs: tuple[Counter, Counter] = (Counter(), Counter())
    seen: dict[str, Counter] = {}
    for page in pages:
        nodes = PageTree(page).nodes
        for node in nodes[1:]:
            pairs[node.text is not None][nodes[node.parent].label, node.label] += 1
            for feature in node.features:
                seen.setdefault(feature, Counter())[node.label] += 1
    states = [sum((c for (_, s), c in (pairs[0] + pairs[1]).items() if s == state), 1) for state in range(3)]

    def likelihoods(counts: Counter) -> tuple[float, ...]:
        rates = [(counts[s] + smoothing) / (states[s] + 1) for s in range(3)]
        return tuple(r / sum(rates) for r in rates)

    # Nothing but boilerplate is inside boilerplate, so smoothing between states is slight.
    row = lambda table, s: [(table[s, t] + 1e-3) / (sum(table[s, u] for u in range(3)) + 3e-3) for t in range(3)]
    return ContentModel(tuple(tuple(tuple(row(table, s)) for s in range(3)) for table in pairs),
                        {feature: likelihoods(counts) for feature, counts in seen.items()})


@cache
def default_model() -> ContentModel:
    return train_content_model(labelled_pages())


def extract_main_text(pages: DataFrame, html: str = "html", model: ContentModel | None = None) -> DataFrame:
    """`pages` without `html` and with `text`, the main text, and `n_chars`, its code points.

    A NULL or empty page, or one without main text, has an empty text. Markup that is cut off or
    wrongly nested is read as far as it goes. Columns of `pages` named like an output are
    replaced.
    """
    model = model or default_model()

    def extract(page: str | None) -> tuple[str, int]:
        text = model.main_text(page)
        return text, len(text)

    clashing = [c for c in ("text", "n_chars") if c in pages.columns and c != html]
    return map_texts(pages.drop(*clashing), html, "text string, n_chars bigint", lambda: extract)
