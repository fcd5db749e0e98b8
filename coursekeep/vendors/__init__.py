"""Page formats, record fields, pagination rules and account settings for each vendor kind.

To add a kind, define its envelopes in a new module, register them in the lists below, and add its
rule to ``functions.outcomes.run_rollup``.
"""

from __future__ import annotations

from coursekeep.vendors import business, classroom, codelab, lms, mooc, skills, video
from coursekeep.vendors.envelope import Envelope

_MODULES = (lms, skills, codelab, mooc, video, business, classroom)
ENVELOPES = tuple(envelope for module in _MODULES for envelope in module.ENVELOPES)
KINDS = tuple(dict.fromkeys(envelope.kind for envelope in ENVELOPES))

# Catalogs with per-course follow-up requests; paginated catalogs; all catalogs; paginated histories.
FOLLOWED_CATALOGS = (lms.CATALOG, mooc.CATALOG, video.CATALOG)
PAGED_CATALOGS = (*FOLLOWED_CATALOGS, business.CATALOG)
CATALOGS = (*PAGED_CATALOGS, codelab.LIVE_CATALOG, codelab.ARCHIVED_CATALOG)
HISTORIES = (lms.HISTORY, codelab.HISTORY, mooc.HISTORY, video.HISTORY)


def envelopes_of(*kinds: str) -> tuple[Envelope, ...]:
    """Return the envelopes for the given vendor kinds."""
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"Unknown vendor kinds: {', '.join(sorted(unknown))}")
    return tuple(envelope for envelope in ENVELOPES if envelope.kind in kinds)
