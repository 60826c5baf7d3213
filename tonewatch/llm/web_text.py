"""Main content extraction from web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

An article's blocks share a tag path from the root and contain far more text and punctuation,
both in total and per block, than blocks on other paths.

1. Compute these four features per path, excluding link text.
2. Smooth them by pooling each container's paths and propagating a fraction to its parent.
3. Combine them into one score. The highest-scoring container is the page's main container.
4. Compare each path with a fraction of that score. Paths inside the main container and headings
   next to it inherit its score; all other paths use their own.

Class names, article elements and the headline only adjust the scores. A class name on an ancestor
of the main container is taken to describe the whole layout and is ignored when scoring paths.
"""

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame

from tonewatch.llm.columns import sanitize_utf8, make_arrow_udf
from tonewatch.llm.html_blocks import FOREIGN, HEADING_TAGS, Block, Path, parse_blocks

_PUNCTUATION = re.compile(r"[.,;:!?、。！，？]")

# Fraction of a container's features that is propagated to its parent.
_ANCESTOR_DECAY = 0.5

# Score bonus for a container with a headline, comparable to a paragraph of several sentences.
_HEADLINE_BONUS = 60.0

# Multipliers for text outside any paragraph, a container inside an article element, a path outside
# the main container and, additionally, a path whose article differs from the main container's.
_BARE_TEXT = 0.3
_IN_ARTICLE = 1.5
_OUTSIDE_CORE = 0.5
_OTHER_ARTICLE = 0.2

# Minimum number of links, with no words between them, for a path to count as a menu.
_MIN_MENU_LINKS = 3


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Add ``text`` from the ``html`` blocks whose relative path score is at least ``threshold``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Tied paths are all kept. Pages that are null, empty or have no content yield an
    empty string, malformed HTML is parsed on a best-effort basis, and long pages are not truncated.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. An existing ``text`` column is replaced; other columns are kept.
    """
    extract = make_arrow_udf(
        pages.sparkSession, lambda html: main_text(html, threshold), "string"
    )
    return pages.withColumn("text", extract(sanitize_utf8("html")))


def main_text(html: str | None, threshold: float = 0.2) -> str:
    """Extract the main text of a single page; see ``extract_main_text``."""
    paths, blocks = parse_blocks(html or "")
    scores = _relative_path_scores(paths, blocks)
    return " ".join(block.text for block in blocks if scores[block.path] >= threshold)


def _relative_path_scores(paths: list[Path], blocks: list[Block]) -> dict[Path, float]:
    """Score each path that has blocks, relative to the main container's score."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores = _score_containers(paths, blocks_by_path)
    main = _select_main_container(paths, scores)
    if main is None:
        return dict.fromkeys(blocks_by_path, 0.0)

    ancestors = _ancestors(main)
    scope = main.article if main.article and main.article.tag == "article" else main
    in_scope = _descendants({scope}, paths)
    nearby = _descendants({scope.parent or scope}, paths)
    boilerplate = _descendants(
        {path for path in paths if path.hint < 1 and path not in ancestors}, paths
    )

    def relative_score(path: Path) -> float:
        article_differs = path.article is not main.article
        not_teaser = path.article is None or path.article in ancestors
        is_title = path.tag == "h1" or (
            path.tag in HEADING_TAGS and path.container is scope.parent
        )
        if (path in in_scope and not article_differs) or (
            is_title and path in nearby and not_teaser
        ):
            score = 1.0
        else:
            score = scores[path.container] / scores[main] * _OUTSIDE_CORE
            score *= _OTHER_ARTICLE if article_differs and score < _OUTSIDE_CORE else 1
        return (
            score * FOREIGN
            if path in boilerplate or _is_menu(path, blocks_by_path[path])
            else score
        )

    return {path: relative_score(path) for path in blocks_by_path}


def _score_containers(
    paths: list[Path], blocks_by_path: dict[Path, list[Block]]
) -> dict[Path, float]:
    features = {path: [0.0] * 4 for path in paths if path.container is path}
    for path, blocks in blocks_by_path.items():
        char_count = sum(len(block.unlinked) for block in blocks)
        punct_count = (
            sum(len(_PUNCTUATION.findall(block.unlinked)) for block in blocks) + 1
        )
        ratios = (
            char_count,
            char_count / len(blocks),
            punct_count,
            punct_count / len(blocks),
        )
        _add_weighted(
            features[path.container],
            ratios,
            _BARE_TEXT if path.container is path else 1,
        )
    for container in reversed(features):
        if container.parent:
            _add_weighted(
                features[container.parent.container],
                features[container],
                _ANCESTOR_DECAY * container.hint,
            )

    h1_containers = {
        path.container
        for path in blocks_by_path
        if path.tag == "h1" and path.container.parent
    }
    return {
        container: (
            math.prod(values) ** 0.25 + _HEADLINE_BONUS * (container in h1_containers)
        )
        * (_IN_ARTICLE if container.article else 1)
        for container, values in features.items()
    }


def _select_main_container(paths: list[Path], scores: dict[Path, float]) -> Path | None:
    """Return the container with the best hint-weighted score, or None if it scores too low.

    If it or an ancestor has a class name penalty, its score must exceed half the headline bonus.
    """
    hints = {None: 1.0}
    for path in paths:
        hints[path] = hints[path.parent] * path.hint
    best = max(scores, key=lambda container: scores[container] * hints[container])
    return (
        best
        if scores[best] > (0 if hints[best] == 1 else _HEADLINE_BONUS / 2)
        else None
    )


def _is_menu(path: Path, blocks: list[Block]) -> bool:
    if (
        path.tag in HEADING_TAGS
        or sum(block.links for block in blocks) < _MIN_MENU_LINKS
    ):
        return False
    return not any(
        character.isalnum() for block in blocks for character in block.unlinked
    )


def _ancestors(path: Path | None) -> set[Path]:
    ancestors = set()
    while path:
        ancestors.add(path)
        path = path.parent
    return ancestors


def _descendants(roots: set[Path], paths: list[Path]) -> set[Path]:
    descendants = set(roots)
    for path in paths:
        if path.parent in descendants:
            descendants.add(path)
    return descendants


def _add_weighted(totals: list[float], values: tuple | list, weight: float) -> None:
    totals[:] = [total + weight * value for total, value in zip(totals, values)]
