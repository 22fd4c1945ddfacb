"""File name patterns and sheet schemas for the seven feeds of a vehicle-rental company."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from feedforge.functions.dates import PLAUSIBLE_YEARS, DateFormat


class FieldType(Enum):
    """The data type that a cleaned cell is parsed as."""

    TEXT = "text"
    DATE = "date"
    NUMBER = "number"


TEXT, DATE, NUMBER = FieldType

# Vehicle identifier columns in priority order: plate, chassis number (VIN) and provisional plate.
IDENTIFIERS = ("imm", "vin", "ww")


@dataclass(frozen=True)
class Field:
    """Mapping from a sheet's header label to a column name and data type."""

    label: str
    name: str
    kind: FieldType = TEXT


@dataclass(frozen=True)
class Feed:
    """Configuration for one export type. Use ``dataclasses.replace`` to override a setting for a run.

    Attributes:
        name: Short code, also used as the name of the feed's store.
        table: Archive table containing the feed's raw rows.
        name_pattern: Java regex, matched case-insensitively anywhere in the file name.
        header_row: Zero-based header row index, or None to detect it from the labels in each file.
        fields: Columns to load, in table order.
        record_key: Business key column that identifies a record across exports.
        required: Required columns; a file missing any of them is rejected.
        sheet: Sheet name or zero-based index.
        one_row_per_key: Whether to deduplicate each file by key, keeping the last row.
        years: Inclusive range of valid years for dates.
        date_spellings: Fallback date formats, tried when the default formats yield no date.
        detect_date_order: Whether to detect month-first date columns in each file and parse them accordingly.
        bind_drifted: Whether a column whose label is missing may be fuzzy-matched to an unrecognised label.
    """

    name: str
    table: str
    name_pattern: str
    header_row: int | None
    fields: tuple[Field, ...]
    record_key: str
    required: tuple[str, ...] = ()
    sheet: str | int = 0
    one_row_per_key: bool = False
    years: tuple[int, int] = PLAUSIBLE_YEARS
    date_spellings: tuple[DateFormat, ...] = ()
    detect_date_order: bool = False
    bind_drifted: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def identifier_keys(self) -> list[str]:
        """Names of the normalised vehicle identifier columns available for this feed."""
        return [f"{name}_norm" for name in IDENTIFIERS if name in self.columns]

    @property
    def schema(self) -> str:
        """DDL schema string for the feed's raw rows."""
        return ", ".join(
            [
                "file_id bigint",
                "row_no int",
                *(f"{name} string" for name in self.columns),
            ]
        )

    def columns_of(self, *field_types: FieldType) -> list[str]:
        return [field.name for field in self.fields if field.kind in field_types]


def whole_word_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns`` when not adjacent to a letter, digit or underscore."""
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(patterns)})(?![\p{{L}}\p{{N}}_])"


# Labels must match the source system's headers, including typos; corrected spellings will not match.

SERVICE = Feed(
    name="ds",
    table="service_lines",
    name_pattern=whole_word_pattern(
        "DS", "Devis[ _-]?Service", "Bon[ _-]?de[ _-]?R[eé]paration"
    ),
    header_row=1,
    record_key="nds_ds",
    required=("nds_ds", "date_ds"),
    fields=(
        Field("Date DS", "date_ds", DATE),
        Field("Description", "description_ds"),
        Field("Désignation Consomation", "designation_article_ds"),
        Field("Founisseur", "fournisseur_ds"),
        Field("Immatriculation", "imm"),
        Field("KM", "km_ds"),
        Field("N°DS", "nds_ds"),
        Field("Prix Unitaire ds", "prix_unitaire_ds_ds"),
        Field("Qté", "qte_ds"),
        Field("ENTITE", "entite_ds"),
        Field("Technicein", "technicien"),
        Field("Code art", "code_art"),
        Field("WW", "ww"),
    ),
)

FLEET = Feed(
    name="fleet",
    table="fleet_lines",
    name_pattern="YFACFLEETDS",
    header_row=1,
    record_key="nds_ds",
    required=("nds_ds", "date_ds", "imm"),
    fields=(
        Field("Date DS", "date_ds", DATE),
        Field("N°DS", "nds_ds"),
        Field("Code art", "code_art"),
        Field("Désignation article", "designation_article_ds"),
        Field("Qté", "qte_ds", NUMBER),
        Field("Mt HT DS", "mt_ht_ds", NUMBER),
        Field("Immatriculation", "imm"),
        Field("KM", "km_ds"),
        Field("Description", "description_ds"),
    ),
)

PURCHASES = Feed(
    name="cb",
    table="purchase_lines",
    name_pattern=whole_word_pattern("YBONC", "Bon[ _-]?de[ _-]?Commande", "BC"),
    header_row=1,
    record_key="num_bc",
    fields=(
        Field("Site", "site_cb"),
        Field("N° BC", "num_bc"),
        Field("Type BC", "type_bc_cb"),
        Field("Immatriculation", "imm"),
        Field("Date BC", "date_cb", DATE),
        Field("Code frs", "code_frs_cb"),
        Field("Fournisseurs", "supplier_cb"),
        Field("Cat. Article", "cat_article_cb"),
        Field("Code article", "code_article_cb"),
        Field("Description article", "description_article_cb"),
        Field("Nature article", "nature_article_cb"),
        Field("Sous-nature article", "sous_nature_article_cb"),
        Field("PU", "unit_price_cb", NUMBER),
        Field("Qté", "qty_cb", NUMBER),
        Field("Prix brut pièce", "brut_price_cb", NUMBER),
        Field("Remise article", "remise_article_cb", NUMBER),
        Field("Montant HT", "amount_ht_cb", NUMBER),
        Field("Total HT", "total_ht_cb", NUMBER),
        Field("Entité", "entity_cb"),
        Field("Marque", "marque_cb"),
        Field("Signé", "signed_cb"),
        Field("Commande Ferme", "firm_order_cb"),
        Field("Réceptionné", "received_cb"),
        Field("Cde origine", "origin_order_cb"),
        Field("Soldé", "closed_cb"),
        Field("Achteur", "buyer_cb"),
        Field("Crée par", "created_by_cb"),
        Field("DS", "ds_cb"),
        Field("Type DS", "type_ds_cb"),
        Field("Client DS", "client_ds_cb"),
        Field("KM", "km_cb", NUMBER),
        Field("Ville", "city_cb"),
        Field("N° facture", "invoice_no_cb"),
        Field("Date récéption", "invoice_date_cb", DATE),
        Field("N° Facture fourn", "invoice_supplier_no_cb"),
        Field("Total facture", "invoice_total_cb", NUMBER),
        Field("N° Avoir", "avoir_no_cb"),
        Field("MT Devise", "amount_devise_cb", NUMBER),
        Field("Devise", "devise_cb"),
        Field("MT MAD", "amount_mad_cb", NUMBER),
    ),
)

CONTRACTS = Feed(
    name="cp",
    table="contract_rows",
    name_pattern=whole_word_pattern("CP"),
    header_row=7,
    record_key="vehicle_key",
    required=("imm", "vin", "ww", "date_debut_cp", "date_fin_cp"),
    fields=(
        Field("IMM", "imm"),
        Field("NUM chassis", "vin"),
        Field("WW", "ww"),
        Field("Client", "client"),
        Field("Date début contrat", "date_debut_cp", DATE),
        Field("Libellé version long", "modele_long"),
        Field("Date fin contrat", "date_fin_cp", DATE),
    ),
)

REGISTER = Feed(
    name="parc",
    table="register_rows",
    name_pattern=whole_word_pattern("PARC"),
    header_row=7,
    record_key="vehicle_key",
    one_row_per_key=True,
    fields=(
        Field("Immatriculation", "imm"),
        Field("N° de chassis", "vin"),
        Field("WW", "ww"),
        Field("Date MCE", "date_mec", DATE),
        Field("Locataire", "locataire_parc"),
        Field("Etat véhicule", "etat_vehicule"),
        Field("Modèle", "modele"),
        Field("Client", "client"),
        Field("Société", "societe"),
    ),
)

REPLACEMENTS = Feed(
    name="rl",
    table="replacement_rows",
    name_pattern=whole_word_pattern("RL", "REMPLACEMENT"),
    header_row=7,
    record_key="reference_rl",
    required=("imm", "reference_rl"),
    one_row_per_key=True,
    fields=(
        Field("Reference", "reference_rl"),
        Field("Date", "date_rl", DATE),
        Field("Immatriculation", "imm"),
        Field("Date début", "date_debut_rl", DATE),
        Field("Date fin", "date_fin_rl", DATE),
        Field("Nbr jours", "nbr_jours_rl", NUMBER),
        Field("Motif", "motif_rl"),
    ),
)

CLAIMS = Feed(
    name="sin",
    table="claim_rows",
    name_pattern=whole_word_pattern("SIN"),
    sheet="Mission Sinistre",
    header_row=7,
    record_key="ref_sin",
    one_row_per_key=True,
    fields=(
        Field("Reference", "ref_sin"),
        Field("Date sinistre", "date_sin", DATE),
        Field("Immatriculation", "imm"),
        Field("Interlocuteur client", "interlocuteur_client"),
        Field("Téléphone client", "tel_client"),
        Field("Conducteur", "conducteur"),
        Field("Téléphone conducteur", "tel_conducteur"),
        Field("Documents de bases", "documents_de_bases"),
        Field("Lieu accident", "lieu_accident"),
        Field("Statut déclaration", "statut_declaration"),
        Field("Date déclaration", "date_declaration", DATE),
        Field("Statut sinistre", "statut_sinistre"),
        Field("Epave", "epave"),
    ),
)

FEEDS = (SERVICE, FLEET, PURCHASES, CONTRACTS, REGISTER, REPLACEMENTS, CLAIMS)


def get_feed(name: str) -> Feed:
    """Look up a feed by its short code."""
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(
        f"unknown feed {name!r}; choose from {', '.join(feed.name for feed in FEEDS)}"
    )
