"""Column-level building blocks: JSON decoding, time parsing, masking, text."""

from paylake.functions.masking import hash_national_id, mask_account, normalise_national_id
from paylake.functions.timeparse import parse_instant, parse_iso_date
from paylake.functions.wire import decode_wire

__all__ = ["decode_wire", "hash_national_id", "mask_account", "normalise_national_id",
           "parse_instant", "parse_iso_date"]
