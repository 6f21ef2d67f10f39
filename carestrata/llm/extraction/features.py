"""DOM node features: markup, the amount and type of descendant text, and position in the page.

Features are purely descriptive. The model learns how each one relates to main content.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

from carestrata.llm.extraction.dom import TEXT_TAG, Node

# Keywords found in tag names, classes, ids and roles, grouped by the page section they usually indicate.
CUES = {
    "article": "article articlebody blogpost body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toc toolbar topnav",
    "header": "banner brand branding header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising promo promotion sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "byline": "author byline dateline meta share sharing social tags",
}

_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple('.!?…。"”»')
_MAX_CACHED_ATTRIBUTES_LENGTH = 300


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the names of the active features for each node."""
    char_counts = [len(node.text) for node in nodes]
    link_char_counts = [node.linked_chars for node in nodes]
    has_title, has_control, has_article = (
        [node.tag in tags for node in nodes]
        for tags in (("h1",), ("input", "button"), ("article", "main"))
    )
    paragraph_counts = [0] * len(nodes)
    max_child_prose_chars = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        char_counts[parent] += char_counts[index]
        link_char_counts[parent] += link_char_counts[index]
        has_title[parent] |= has_title[index]
        has_control[parent] |= has_control[index]
        has_article[parent] |= has_article[index]
        paragraph_counts[parent] += nodes[index].tag in ("p", TEXT_TAG)
        max_child_prose_chars[parent] = max(
            max_child_prose_chars[parent], char_counts[index] - link_char_counts[index]
        )
    page_prose_chars = max(char_counts[0] - link_char_counts[0], 1)
    title_index = max(
        (index for index, node in enumerate(nodes) if node.tag == "h1"), default=None
    )
    markup_features = [_get_markup_features(node) for node in nodes]
    similar_sibling_counts = Counter(
        zip((node.parent for node in nodes), markup_features, strict=True)
    )
    has_titled_article = any(
        contains_title and node.tag in ("article", "main")
        for node, contains_title in zip(nodes, has_title, strict=True)
    )

    node_features = []
    contexts = [(None, False)] * len(nodes)
    for index, node in enumerate(nodes):
        node_type = (
            "text"
            if node.tag == TEXT_TAG
            else "paragraph" if node.tag == "p" else "box"
        )
        prose_chars = char_counts[index] - link_char_counts[index]
        # Propagate ancestor context to every node so that a container's markup carries as much weight as all
        # of its paragraphs combined.
        boilerplate_context, in_article = contexts[node.parent]
        if "cue furniture" in markup_features[index]:
            boilerplate_context = (
                "untitled"
                if title_index is None
                else "wrapper" if has_title[index] else "apart"
            )
            in_article = False
        contexts[index] = (
            boilerplate_context,
            in_article or "cue article" in markup_features[index],
        )
        features = [
            *markup_features[index],
            "within furniture {} article {}".format(*contexts[index]),
            f"{node_type} size {min(char_counts[index].bit_length() // 2, 5)}",
            f"{node_type} links {-(-4 * link_char_counts[index] // max(char_counts[index], 1))}",
        ]
        if node_type == "text":
            features.append(
                f"sentence {node.text.endswith(_SENTENCE_ENDS)} copyright {'©' in node.text}"
            )
        elif node_type == "box":
            features += [
                f"prose share {5 * prose_chars // page_prose_chars}",
                f"heaviest {prose_chars == max_child_prose_chars[node.parent]}",
                f"paragraphs {min(paragraph_counts[index], 3)}",
                f"alike {min(similar_sibling_counts[node.parent, markup_features[index]], 3)}",
                f"control {has_control[index]}",
            ]
        if title_index is not None:
            features.append(
                "holds title"
                if has_title[index]
                else "before title" if index < title_index else "after title"
            )
        if has_titled_article and not has_article[index] and not contexts[index][1]:
            features.append("outside the marked article")
        node_features.append(features)
    return node_features


def _get_markup_features(node: Node) -> tuple[str, ...]:
    parse_features = (
        _parse_markup_features_cached
        if len(node.attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
        else _parse_markup_features
    )
    return parse_features(node.tag, node.attributes)


def _parse_markup_features(tag: str, attributes: str) -> tuple[str, ...]:
    words = (
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            " ".join([tag.strip("#"), *_NAME_ATTRIBUTE_PATTERN.findall(attributes)])
        )
    )
    cues = {
        _CUE_BY_WORD[word] for word in words if word in _CUE_BY_WORD and tag != TEXT_TAG
    }
    if _HIDDEN_PATTERN.search(attributes):
        cues.add("hidden")
    if cues - {"article"}:
        cues = cues - {"article"} | {"furniture"}
    return f"tag {tag}", *(f"cue {cue}" for cue in sorted(cues))


_parse_markup_features_cached = lru_cache(maxsize=20_000)(_parse_markup_features)
