"""Parse page names and link targets of the form ``Namespace:Name#section|label``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.markup import trim

# Recognized namespace prefixes; all other pages are articles.
NAMESPACES = ("Category", "File", "Template", "Talk")
ARTICLE_NAMESPACE = "Main"
CATEGORY_PREFIX = "Category:"


def base_name(target: Column) -> Column:
    """Strip the section and label from a link target."""
    return trim(_strip_section_and_label(target))


def link_label(target: Column) -> Column:
    """Return a link's anchor text: its label, or the page name if the label is missing or blank."""
    pipe_pos = F.instr(target, "|")
    label = F.when(pipe_pos > 0, trim(F.substr(target, pipe_pos + 1)))
    return F.coalesce(F.nullif(label, F.lit("")), base_name(target))


def canonical_name(name: Column) -> Column:
    """Normalize a name: drop the section and label, convert underscores to spaces and capitalize the first letter."""
    cleaned = trim(F.replace(_strip_section_and_label(name), F.lit("_"), F.lit(" ")))
    return F.concat(F.upper(F.substring(cleaned, 1, 1)), F.substr(cleaned, F.lit(2)))


def namespace(name: Column) -> Column:
    """Return the namespace of a page name."""
    prefix_matches = [
        F.when(name.startswith(f"{prefix}:"), prefix) for prefix in NAMESPACES
    ]
    return F.coalesce(*prefix_matches, F.lit(ARTICLE_NAMESPACE))


def extract_categories(outlinks: Column) -> Column:
    """Return the distinct categories in a page's outlinks, without sort keys and ordered by name."""
    category_links = F.filter(
        outlinks, lambda target: target.startswith(CATEGORY_PREFIX)
    )
    names = F.transform(
        category_links, lambda target: trim(F.substring_index(target, "|", 1))
    )
    return F.sort_array(F.array_distinct(names))


def _strip_section_and_label(target: Column) -> Column:
    return F.substring_index(F.substring_index(target, "|", 1), "#", 1)
