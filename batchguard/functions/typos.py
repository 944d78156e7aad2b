"""Keyboard typo injection for string columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchguard.functions.draws import Key, uniform_index

# Adjacent keys on a QWERTY keyboard for each lowercase letter.
KEYBOARD_NEIGHBOURS = (
    "a:qsz b:vng c:xvd d:sfce e:wrd f:dgvr g:fhbt h:gjny i:uok "
    "j:hkmu k:jli l:kop m:nj n:bmh o:ipl p:ol q:wa r:etf "
    "s:adxw t:ryg u:yij v:cbf w:qes x:zcs y:tuh z:ax"
)


def inject_typo(text: Column, *keys: Key) -> Column:
    """Replace one random character with an adjacent key; no-op if that character is not a-z."""
    neighbours_by_letter = dict(
        entry.split(":") for entry in KEYBOARD_NEIGHBOURS.split()
    )
    neighbour_map = F.from_json(
        F.lit(json.dumps(neighbours_by_letter)), "map<string, string>"
    )
    position = _draw_position(text, *keys, "position")
    neighbours = F.try_element_at(neighbour_map, F.substring(text, position, 1))
    replacement = F.substring(
        neighbours, _draw_position(neighbours, *keys, "neighbour"), 1
    )
    return F.coalesce(F.overlay(text, replacement, position, 1), text)


def _draw_position(text: Column, *keys: Key) -> Column:
    return (uniform_index(F.length(text), *keys) + 1).cast("int")
