"""Site templates built from token equivalence classes (Arasu and Garcia-Molina, 2003) for main text extraction."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from lapsewatch.llm.html_pages import PARAGRAPH_TAGS, Block, TokenKind, Page, end_token

# Weight multiplier for text inside an ARTICLE element.
_ARTICLE_WEIGHT = 8
# Constant text up to this fraction of a slot's text is a boilerplate notice. More indicates duplicated articles.
_NOTICE_RATIO = 0.2
# An element is not treated as a wrapper if its own paragraphs hold more than this fraction of its text.
_LOOSE_TEXT_RATIO = 0.2


@dataclass
class TokenStats:
    """A token's position, occurrence count and amount of enclosed non-link text, aggregated over ``pages`` pages."""

    token: int
    parent: int
    depth: int
    kind: int
    pages: int = 1
    occurrences: int = 1
    prose: int = 0
    first_place: int = 0


def compute_token_stats(
    page: Page, content_blocks: Iterable[Block]
) -> dict[int, TokenStats]:
    """Compute statistics for each token on a page, counting only the text in ``content_blocks``."""
    stats_by_token = {}

    def record_occurrence(token: int, parent: int, depth: int, kind: TokenKind) -> None:
        if stats := stats_by_token.get(token):
            stats.kind = max(stats.kind, kind)
            stats.occurrences += 1
        else:
            stats_by_token[token] = TokenStats(token, parent, depth, kind)

    for element in page.elements:
        record_occurrence(
            element.token, element.parent.token, element.depth, element.kind
        )
        record_occurrence(
            end_token(element.token), element.token, element.depth + 1, TokenKind.END
        )
    for block in page.blocks:
        record_occurrence(
            block.token, block.element.token, block.element.depth + 1, TokenKind.TEXT
        )
    for position, token in reversed(list(enumerate(page.tokens))):
        stats_by_token[token].first_place = position
    for block in content_blocks:
        stats_by_token[block.token].prose += block.prose
    for stats in reversed(stats_by_token.values()):
        if stats.parent in stats_by_token:
            stats_by_token[stats.parent].prose += stats.prose
    return stats_by_token


def find_violated_classes(
    tokens: Iterable[int], classes: Sequence[Sequence[int]]
) -> set[int]:
    """Return the indices of classes that are out of order on a page or do not nest with a higher-priority class.

    ``classes`` is sorted by descending priority, each with its tokens in template order. Two classes nest if
    every occurrence of one lies outside the other or between two of its consecutive tokens.
    """
    token_positions = {
        token: (class_id, position)
        for class_id, members in enumerate(classes)
        for position, token in enumerate(members)
    }
    expected_positions = [0] * len(classes)
    open_classes = []
    violated = set()
    for class_id, position in filter(None, map(token_positions.get, tokens)):
        if position != expected_positions[class_id]:
            violated.add(class_id)
        if class_id in violated:
            continue
        while position and (inner_id := open_classes[-1]) != class_id:
            if inner_id < class_id and inner_id not in violated:
                violated.add(class_id)
                break
            violated.add(open_classes.pop())
        else:
            expected_positions[class_id] = (position + 1) % len(classes[class_id])
            if not position:
                open_classes.append(class_id)
            if not expected_positions[class_id]:
                open_classes.pop()
    return violated


class Template:
    """A tree of the tokens in a layout's valid equivalence classes. All other page content fills its slots.

    A host with too few pages has an empty template, so each of its pages is processed independently.
    """

    def __init__(self, uses: Iterable[TokenStats] = ()):
        uses = {stats.token: stats for stats in uses}
        constant_prose = defaultdict(int)
        text_stats = [stats for stats in uses.values() if stats.kind == TokenKind.TEXT]
        for stats in text_stats:
            constant_prose[stats.parent] += stats.prose

        def belongs_to_template(stats: TokenStats) -> bool:
            total_prose = uses[stats.parent].prose if stats.parent in uses else 0
            return (
                not _NOTICE_RATIO * total_prose
                < constant_prose[stats.parent]
                < total_prose
            )

        self._constants = {
            stats.token for stats in text_stats if belongs_to_template(stats)
        }
        self._weights = _compute_slot_weights(uses, self._constants)

    def main_text(self, page: Page) -> str:
        """Extract the slot text from the page's main region, joining blocks with a single space."""
        slot_blocks = [
            block for block in page.content() if block.token not in self._constants
        ]
        if self._constants and not slot_blocks:
            # Duplicates of one article produce a template with no slots, so fall back to the empty template.
            return Template().main_text(page)
        weights = self._weights
        if not all(
            element.furniture or element.token in weights for element in page.elements
        ):
            weights = (
                _compute_slot_weights(compute_token_stats(page, slot_blocks), set())
                | weights
            )
        region = _find_main_region(page, slot_blocks, weights)
        return " ".join(
            block.text for block in slot_blocks if block.element.token in region
        )


def _compute_slot_weights(
    uses: Mapping[int, TokenStats], constant_tokens: set[int]
) -> dict[int, float]:
    """Weight each element by its average amount of variable text per page. A list of records counts as one record."""
    totals = {
        token: float(stats.prose)
        for token, stats in uses.items()
        if stats.kind >= TokenKind.PLAIN
    }
    for stats in sorted(uses.values(), key=lambda stats: -stats.depth):
        parent = uses.get(stats.parent)
        if stats.kind >= TokenKind.RECORD:
            count_per_parent = (
                stats.occurrences
                / stats.pages
                / (parent.occurrences / parent.pages if parent else 1)
            )
            is_single_article = (
                stats.kind == TokenKind.ARTICLE and count_per_parent <= 1
            )
            totals[stats.token] *= (
                _ARTICLE_WEIGHT if is_single_article else 1 / max(count_per_parent, 1)
            )
        if parent and (stats.token in totals or stats.token in constant_tokens):
            totals[parent.token] += totals.get(stats.token, 0) - stats.prose
    return {token: total / uses[token].pages for token, total in totals.items()}


def _find_main_region(
    page: Page, slot_blocks: Iterable[Block], weights: Mapping[int, float]
) -> set[int]:
    """Return the main region's element tokens, descending while one child container has over half the weight.

    Traversal stops at an article, or at an element whose own paragraphs have significant weight. Headlines
    passed during traversal are also included in the region, along with their sibling paragraphs.
    """
    children_by_parent = defaultdict(dict)
    direct_prose = defaultdict(int)
    for element in page.elements:
        if not element.furniture:
            children_by_parent[element.parent.token][element.token] = element
    for block in slot_blocks:
        direct_prose[block.element.token] += block.prose

    region_root, region = page.root, set()
    while region_root.tag != "article":
        children = children_by_parent[region_root.token]
        paragraphs = [
            token
            for token, element in children.items()
            if element.tag in PARAGRAPH_TAGS
        ]
        direct_weight, total_weight = (
            direct_prose[region_root.token] + sum(map(weights.get, tokens))
            for tokens in (paragraphs, children)
        )
        heaviest_child = max(children, key=weights.get, default=None)
        if (
            heaviest_child in (None, *paragraphs)
            or 2 * weights[heaviest_child] <= total_weight
        ):
            break
        if (
            region_root is not page.root
            and direct_weight > _LOOSE_TEXT_RATIO * total_weight
        ):
            break
        if region_root.headed and not children[heaviest_child].holds_headline:
            region.update(paragraphs)
        region_root = children[heaviest_child]

    region.add(region_root.token)
    for element in page.elements:
        if (
            element.parent.token in region
            or element.tag == "h1"
            and not region_root.holds_headline
        ):
            region.add(element.token)
    return region
