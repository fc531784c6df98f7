"""Per-card state for the live profiles in Spark's state store, and the logic that updates it in each micro-batch.

A call from Spark into Python costs far more than processing a card's few tickets, so state is keyed by card group.
PySpark converts each column once per group and each struct field once per row. To reduce that overhead, messages and
change records are packed into three arrays, one per data type. Timestamps are microseconds since the Unix epoch.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS_PER_HOUR = 3_600_000_000
# A message is late if it is received more than MAX_DELAY after the sale. It may also be delivered out of order, after
# messages received up to MAX_DISORDER later.
MAX_DELAY = MAX_DISORDER = 48 * MICROS_PER_HOUR

# A JSON object keyed by card code. Each value is a separate JSON string, so only cards with new messages are parsed.
GROUP_STATE_TYPES = {"cards": "string"}
PACKED_TYPES = {
    "texts": "array<string>",
    "counts": "array<bigint>",
    "amounts": "array<double>",
}

# Packed message fields and the fields appended in a change record, in the order that ``_update_card_state`` expects.
_MESSAGE_FIELDS = {
    "texts": ("card_code", "ticket_id", "phase"),
    "counts": ("received", "message_no", "sold", "n_tickets", "n_lines", "n_online"),
    "amounts": ("sales", "discount", "recency", "gift_discount"),
}
_ADDED_FIELDS = {
    "texts": (),
    "counts": ("n_tickets_before", "n_lines_before", "n_online_before"),
    "amounts": ("sales_before", "discount_before", "recency_before", "waived_discount"),
}
_INITIAL_CARD_STATE = (0, 0, 0, 0.0, 0.0, None, 0.0, -(2**63), ())

_PackedRow = tuple[list[str], list[int], list[float | None]]


def pack_message() -> list[Column]:
    """Pack the message columns into the arrays that ``advance_cards`` reads."""
    return [
        F.array(*_MESSAGE_FIELDS[array_col]).cast(dtype).alias(array_col)
        for array_col, dtype in PACKED_TYPES.items()
    ]


def unpack_change() -> list[Column]:
    """Unpack the arrays returned by ``advance_cards`` into named columns. Fields that were not appended are null."""
    fields = {
        array_col: _MESSAGE_FIELDS[array_col] + _ADDED_FIELDS[array_col]
        for array_col in PACKED_TYPES
    }
    return [
        F.get(array_col, i).alias(name)
        for array_col, names in fields.items()
        for i, name in enumerate(names)
    ]


def advance_cards(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new tickets to their cards' running totals in arrival order, and emit each with the previous totals.

    A ticket stays in state for deduplication as long as it can be redelivered. A ticket sold before its card's
    ``watermark`` cannot be distinguished from a duplicate, so it is emitted without totals and is not applied. This
    does not occur when messages are delivered in arrival order.
    """
    card_states = json.loads(state.get[0]) if state.exists else {}
    messages_by_card = defaultdict(list)
    changes = []
    for message in sorted(_iter_messages(chunks), key=_arrival_order_key):
        (card_code, _, _), _, _ = message
        messages_by_card[card_code].append(message)
    for card_code, messages in messages_by_card.items():
        card_state, card_changes = _update_card_state(
            (
                json.loads(card_states[card_code])
                if card_code in card_states
                else _INITIAL_CARD_STATE
            ),
            messages,
        )
        card_states[card_code] = json.dumps(card_state)
        changes += card_changes
    state.update((json.dumps(card_states),))
    if changes:
        yield pd.DataFrame(changes, columns=list(PACKED_TYPES))


def _update_card_state(
    card_state: Sequence, messages: list[_PackedRow]
) -> tuple[Sequence, list[_PackedRow]]:
    """Apply a card's messages and return its updated state and change records. ``messages`` must not be empty."""
    (
        n_tickets,
        n_lines,
        n_online,
        sales,
        discount,
        recency,
        waived_discount,
        watermark,
        recent_tickets,
    ) = card_state
    seen = set(map(tuple, recent_tickets))
    changes = []
    for texts, counts, amounts in messages:
        _, ticket_id, _ = texts
        received_at, _, sold_at, new_tickets, new_lines, new_online = counts
        if (ticket_id, sold_at) in seen:
            continue
        seen.add((ticket_id, sold_at))
        if sold_at >= watermark:
            new_sales, new_discount, new_recency, gift_discount = amounts
            if sales == 0:
                waived_discount += gift_discount
            counts += n_tickets, n_lines, n_online
            amounts += sales, discount, recency, waived_discount
            n_tickets = n_tickets + new_tickets
            n_lines = n_lines + new_lines
            n_online = n_online + new_online
            sales = sales + new_sales
            discount = discount + new_discount
            recency = new_recency
        changes.append((texts, counts, amounts))
    watermark = max(watermark, received_at - MAX_DISORDER - MAX_DELAY)
    recent_tickets = sorted(
        [(ticket_id, sold_at) for ticket_id, sold_at in seen if sold_at >= watermark]
    )
    return (
        n_tickets,
        n_lines,
        n_online,
        sales,
        discount,
        recency,
        waived_discount,
        watermark,
        recent_tickets,
    ), changes


def _iter_messages(chunks: Iterator[pd.DataFrame]) -> Iterator[_PackedRow]:
    for chunk in chunks:
        yield from zip(
            *(
                [values.tolist() for values in chunk[array_col].to_numpy()]
                for array_col in PACKED_TYPES
            )
        )


def _arrival_order_key(message: _PackedRow) -> list[int]:
    """Return a message's sort key: received timestamp, then message number."""
    _, counts, _ = message
    return counts[:2]
