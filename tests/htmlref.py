"""Plain-Python readings of page markup, used as brute-force references in tests.

They use the standard library's HTML tokenizer, independent of the Spark operators.
"""

from html.parser import HTMLParser


def _classes(attrs):
    for k, v in attrs:
        if k == "class" and v:
            return v.split()
    return []


class _ThreadReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"  # before, inside, after
        self.depth = 0
        self.blocks = []  # dicts: comment, has_para, cut, parts
        self.current = None
        self.in_para = False

    def _end_para(self):
        if self.in_para:
            self.current["done"] = True
        self.in_para = False

    def handle_starttag(self, tag, attrs):
        if self.state == "after":
            return
        if self.state == "before":
            if tag == "div" and "thread" in _classes(attrs):
                self.state, self.depth = "inside", 1
            return
        if tag in ("p", "div"):
            self._end_para()
        if tag == "div":
            if self.depth == 1:
                self.current = {"comment": "comment" in _classes(attrs), "has_para": False,
                                "done": False, "parts": []}
                self.blocks.append(self.current)
            self.depth += 1
        elif tag == "p" and self.depth == 2 and self.current and self.current["comment"] \
                and not self.current["has_para"]:
            self.current["has_para"] = True
            self.in_para = True
        elif tag == "br" and self.in_para:
            self.current["parts"].append("\n")

    def handle_startendtag(self, tag, attrs):
        if tag == "br" and self.in_para:
            self.current["parts"].append("\n")
        elif tag in ("p", "div") and self.state == "inside":
            self._end_para()

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag in ("p", "div"):
            self._end_para()
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.state = "after"

    def handle_data(self, data):
        if self.in_para:
            self.current["parts"].append(data)


def thread_comments(html, limit=8):
    reader = _ThreadReader()
    reader.feed(html)
    reader.close()
    out = []
    for b in reader.blocks:
        if not b["comment"]:
            continue
        text = "".join(b["parts"]).strip(" \t\n\r\f\v")
        if not b["has_para"] or not b["done"] or text == "":
            break
        out.append(text)
    return out if limit is None else out[:limit]


class _AnchorReader(HTMLParser):
    def __init__(self, css_class):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.links = []
        self.current = None
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            if self.current is not None:
                self.links.append(self.current)
                self.current = None
            if self.css_class in _classes(attrs):
                self.current = {"href": dict(attrs).get("href"), "text": []}

    def handle_endtag(self, tag):
        if tag == "a" and self.current is not None:
            self.links.append(self.current)
            self.current = None

    def handle_data(self, data):
        if self.current is not None and self.lasttag not in ("script", "style"):
            self.current["text"].append(data)

    def close(self):
        super().close()
        if self.current is not None:
            self.links.append(self.current)


def listing_links(html, css_class="bylink"):
    reader = _AnchorReader(css_class)
    reader.feed(html)
    reader.close()
    return [(a["href"], "".join(a["text"]).strip(" \t\n\r\f\v")) for a in reader.links]


class _MenuReader(HTMLParser):
    def __init__(self, container_id):
        super().__init__(convert_charrefs=True)
        self.container_id = container_id
        self.inside = False
        self.done = False
        self.items = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.inside:
            if dict(attrs).get("id") == self.container_id:
                self.inside = True
            return
        if tag == "li":
            self.items.append(None)
        elif tag == "a" and self.items and self.items[-1] is None:
            self.items[-1] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if self.inside and tag == "div":
            self.inside, self.done = False, True


def nth_menu_href(html, container_id="header-bottom-left", n=5):
    reader = _MenuReader(container_id)
    reader.feed(html)
    reader.close()
    return reader.items[n - 1] if len(reader.items) >= n else None
