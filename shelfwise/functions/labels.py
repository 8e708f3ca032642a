"""Lookup labels for codes of the source system."""

from pyspark.sql import Column, functions as F

from shelfwise.functions.text import clean_text

# Short unit labels by presentation text of the catalogue (upper-cased).
UNIT_LABELS = {
    "UNIDAD": "u", "UND": "u", "U": "u",
    "GRAMO": "g", "GRAMOS": "g", "G": "g",
    "KILO": "kg", "KILOS": "kg", "KG": "kg",
    "LITRO": "L", "LITROS": "L",
    "ML": "ml",
    "CAJA": "ca",
    "PAQUETE": "paq",
    "DOCENA": "doc",
}

# Payment method labels by payment code.
PAYMENT_LABELS = {
    "F01": "Contado/Efectivo",
    "F02": "Tarjeta crédito",
    "F03": "Tarjeta débito",
    "F04": "Transferencia",
    "F05": "Crédito a 30 días",
    "F06": "Crédito a 60 días",
    "F07": "Crédito a 90 días",
    "F08": "Cheque",
    "F09": "Nequi/Daviplata",
    "F10": "Bono/Voucher",
    "SIN_COD": "Sin clasificar",
}


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def unit_label(pack: Column | str) -> Column:
    """Unit label of a presentation text: known words map, blank is 'u',
    anything else is its first three characters lower-cased."""
    p = F.upper(clean_text(F.col(pack) if isinstance(pack, str) else pack))
    return (F.when(p.isNull() | (p == ""), F.lit("u"))
            .otherwise(F.coalesce(_map(UNIT_LABELS)[p], F.lower(F.substring(p, 1, 3)))))


def payment_label(code: Column | str) -> Column:
    """Label of a payment code; unknown codes label as themselves."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(_map(PAYMENT_LABELS)[c], c)
