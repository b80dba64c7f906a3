"""Label sets of the marketplace warehouse: recodings and region groups."""

from __future__ import annotations

# Order status (trimmed, upper-cased) to its clean Portuguese label; anything
# else, NULL included, is INVALID_LABEL.
ORDER_STATUS_LABELS = {
    "UNAVAILABLE": "INDISPONÍVEL",
    "SHIPPED": "DESPACHADO",
    "INVOICED": "PROCESSADO",
    "CREATED": "CRIADO",
    "APPROVED": "APROVADO",
    "PROCESSING": "EM PROCESSAMENTO",
    "DELIVERED": "ENTREGUE",
    "CANCELED": "CANCELADO",
}

# Payment type (upper-cased, trimmed) to its clean label. The two types in
# PAYMENT_TYPES_KEPT keep their upper-cased, untrimmed input instead.
PAYMENT_TYPE_LABELS = {
    "NOT_DEFINED": "INDEFINIDO",
    "DEBIT_CARD": "DEBITO",
    "CREDIT_CARD": "CREDITO",
}
PAYMENT_TYPES_KEPT = ("BOLETO", "VOUCHER")

INVALID_LABEL = "INVÁLIDO"

# Product categories (trimmed, upper-cased) that are renamed; a missing
# category is labelled UNINFORMED_CATEGORY.
CATEGORY_RECODES = {
    "LA CUISINE": "COZINHA",
    "COOL_STUFF": "MISCELÂNEA",
}
UNINFORMED_CATEGORY = "NÃO INFORMADO"

# Placeholder for a missing review title or comment.
MISSING_TEXT = "N/SA"

# Brazilian macro-regions and their state codes.
REGIONS = {
    "Sul": ("RS", "SC", "PR"),
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Nordeste": ("BA", "PE", "CE", "RN", "PB", "AL", "SE", "PI", "MA"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Norte": ("AM", "PA", "AC", "RO", "RR", "AP", "TO"),
}

# The 27 valid state codes.
STATE_CODES = tuple(code for codes in REGIONS.values() for code in codes)

DELIVERED_RAW_STATUS = "delivered"
DELIVERED_LABEL = ORDER_STATUS_LABELS["DELIVERED"]
