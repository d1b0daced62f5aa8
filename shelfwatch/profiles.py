"""Layout profiles: the settings that make one listing pipeline serve three shop layouts.

``grocery`` pages show one result page per search with the pack size in its
own field; ``marketplace`` pages are paged and the size is parsed from the
title; ``darkstore`` pages are one page, sizes parsed from the title, and
carry no relevance filter.
"""

from __future__ import annotations

GROCERY = "grocery"
MARKETPLACE = "marketplace"
DARKSTORE = "darkstore"
LAYOUTS = (GROCERY, MARKETPLACE, DARKSTORE)

#: Layouts whose comparable rows are only those tagged relevant to the keyword.
RELEVANCE_LAYOUTS = (GROCERY, MARKETPLACE)
#: Layouts whose snapshots and change rules keep identical rows once.
DISTINCT_LAYOUTS = (MARKETPLACE, DARKSTORE)
#: Layouts whose list price falls back to the current price.
FALLBACK_LIST_LAYOUTS = (MARKETPLACE, DARKSTORE)
#: Layouts whose pack size is parsed from the title.
SPLIT_SIZE_LAYOUTS = (MARKETPLACE, DARKSTORE)

#: Change types, in the order reports list them, with the short names of pivot columns.
CHANGE_TYPES = {
    "price": "price",
    "offer price": "offer",
    "grammage": "grammage",
    "new in results": "new",
    "dropped from results": "dropped",
}
