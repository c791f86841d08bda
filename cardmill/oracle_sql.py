"""Reference SQL of the jobs that have one, keyed by job name.

Each statement restates a job's result in plain SQL over the corpus tables
registered as views under their own names; the tests compare both.
"""

from cardmill.operators.archives import CARD_META_SQL, MERGED_ARCHIVE_NOTES_SQL, NOTE_META_SQL
from cardmill.operators.decks import REQUIRED_KEYS_SQL, SCHEMA_DRIFT_SQL
from cardmill.operators.media import (
    MEDIA_INVENTORY_SQL, MEDIA_MANIFEST_SQL, MEDIA_REFS_SQL, ORPHAN_MEDIA_SQL,
)
from cardmill.operators.notes import KEY_CHECK_SQL, TAG_COUNTS_SQL
from cardmill.operators.speech import VOICE_MATCH_SQL
from cardmill.operators.translation import STORED_TRANSLATION_ANSWERS_SQL

ORACLE_SQL = {
    "required_keys": REQUIRED_KEYS_SQL,
    "schema_drift": SCHEMA_DRIFT_SQL,
    "tag_counts": TAG_COUNTS_SQL,
    "key_check": KEY_CHECK_SQL,
    "media_inventory": MEDIA_INVENTORY_SQL,
    "media_refs": MEDIA_REFS_SQL,
    "media_manifest": MEDIA_MANIFEST_SQL,
    "orphan_media": ORPHAN_MEDIA_SQL,
    "store_translation_answers": STORED_TRANSLATION_ANSWERS_SQL,
    "note_meta": NOTE_META_SQL,
    "card_meta": CARD_META_SQL,
    "merge_archive_exports": MERGED_ARCHIVE_NOTES_SQL,
    "voice_match": VOICE_MATCH_SQL,
}
