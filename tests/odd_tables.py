"""A small synthetic warehouse of data quality edge cases for the tests.

It has duplicate keys with conflicting values, orphaned foreign keys, nulls in any nullable column,
NaN and infinite numbers, and text with leading or trailing spaces, quotes, line breaks and Unicode.
"""

import random

from gutlake.sources.schemas import TABLES

NAN, INF = float("nan"), float("inf")

EDGE_CASE_STRINGS = [
    "",
    " ",
    'a,"b"\\',
    "two\nlines",
    "cr\rlf\r\n",
    "Ünï",
    "～",
    "\U0001f415",
    "NULL",
]
FARM_PROJECTS = ["P000001", "P000003", "P7-B", "", "a/b=c %41", "Ünï" * 120, "007"]
PET_PROJECTS = [
    "P000002",
    "P000004",
    "P000003",
    "__HIVE_DEFAULT_PARTITION__",
    "P9\n",
    "..",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "29/02/2024",
    "31/04/2022",
    "01/13/2022",
    "2022-7-1",
    "",
]
DATES += ["2021-05-05 ", "2021-05-05\n", "05/05/2021", "0000-01-01", "٢٠٢١-01-01"]
GENES = [
    "IL10",
    "IL1B",
    "MUC2",
    "NTR 5A",
    "NTR5A",
    "il10",
    "Age",
    "a.b`c",
    " ",
    "${env:HOME}",
]
SCORES = [
    "Villus Height",
    "MUC2",
    "Necrosis (%)",
    "MUC2_x",
    "Erosión",
    "EROSIÓN",
    "Genes",
]
LOCATIONS = {"C": "Cecum", "I": "Ileum", "F": "Feces"}
OTUS = [f"OTU{number}" for number in range(70)] + ["", "otu1", "～", "\U0001f415"]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def fuzz_number(value: float) -> float:
        return (
            value
            if rng.random() < 0.93
            else choice([NAN, INF, -INF, 0.0, -0.0, -1.0, 0.5])
        )

    def fuzz_text(*values: str) -> str:
        return choice(values if rng.random() < 0.85 else EDGE_CASE_STRINGS)

    def make_sample_ids(specimen: str, assay: str) -> list[str]:
        bad_suffixes = [
            "",
            f"-{assay.lower()}",
            f"-{assay} ",
            f"-{assay}\n",
            f"-{assay}" * 2,
        ]
        suffixes = [f"-{assay}"] * (rng.random() < 0.9) + [choice(bad_suffixes)] * (
            rng.random() < 0.2
        )
        return [specimen + suffix for suffix in suffixes]

    tables = {name: [] for name in TABLES}
    for project in [*FARM_PROJECTS[:-1], *PET_PROJECTS, "Unused"] * 2:
        details = (
            fuzz_text("Line 1"),
            fuzz_text("Acme", "acme ", "Zed"),
            fuzz_text("Yes"),
            fuzz_text("Utopia"),
        )
        tables["projects"].append(
            (project, choice(["Broiler", "Swine"]), *details, choice(DATES))
        )
    for kit, project in enumerate(FARM_PROJECTS[:2] * 5 + FARM_PROJECTS * 2):
        age = choice(["7", "21", "35", "35", "3 weeks", "D21", "12345", "21\n"])
        farm = fuzz_text("Farm"), fuzz_text("Town")
        treatment = fuzz_text("Control"), [1, 2, 1, 3, 2, 1, 0][kit // 2 % 7]
        tables["kits_prod"].append((f"K{kit}", project, age, *treatment, *farm))
    for kit, project in enumerate(PET_PROJECTS * 2 + ["Lonely"]):
        tables["kits_pets"].append(
            (f"G{kit}", project, fuzz_text("Diet"), fuzz_text("Raw", "Dry"))
        )

    specimens = []
    for animal in [f"A{number}" for number in range(110)] + [
        "a1",
        "",
        "OT",
        "A.`1",
        "A\n1",
    ]:
        kit = "K0"
        if animal[1:].isdigit():
            kit = f"K{rng.randrange(10 if rng.random() < 0.7 else 26)}"
        kit = "K0" if animal in ("A1", "a1") else kit
        animal_attrs = fuzz_text("Male"), choice(["H1", "H2"]), rng.randrange(4)
        tables["animals_prod"].append(
            (animal, fuzz_text("01"), kit, *animal_attrs, fuzz_text("MGH", "M", "gh"))
        )
        specimens += [
            (animal + site, animal, site) for site in ("U" if animal == "OT" else "CI")
        ]
    for pet in [f"D{number}" for number in range(16)] + ["A1", ""]:
        kit = rng.randrange(12)
        for visit in range(4):
            kit = rng.randrange(12) if rng.random() < 0.1 else kit
            pet_attrs = (
                fuzz_text("Rex"),
                fuzz_text("City"),
                fuzz_text("Hound"),
                "Dog",
                fuzz_number(3.5),
                rng.randrange(4),
            )
            tables["animals_pets"].append(
                (f"{pet}_0{visit}", pet, f"G{kit}", *pet_attrs, fuzz_text("F"))
            )
            specimens.append(
                (f"{pet}_0{visit}{choice(['F', 'F', 'F', 'FF'])}", pet, "F")
            )

    for specimen, animal, site in specimens:
        location = LOCATIONS.get(site)
        for sample in make_sample_ids(specimen, "M"):
            alpha_diversity = fuzz_number(rng.randrange(10, 40) / 10), fuzz_number(
                float(rng.randrange(20, 60))
            )
            sample_attrs = (
                fuzz_text(*[animal] * 9, "A2", "D1"),
                fuzz_text("R1", "R2", "R10"),
                fuzz_text(location),
            )
            tables["microbiome"].append((sample, *sample_attrs, *alpha_diversity))
        for sample in make_sample_ids(specimen, "M") + [f"{specimen}-R"] * (
            rng.random() < 0.2
        ):
            guild_start = rng.randrange(6) * 6
            for otu in (
                rng.sample(OTUS[36:], choice([1, 8, 25]))
                + OTUS[guild_start : guild_start + choice([0, 6])]
            ):
                reads = fuzz_number(
                    float(choice([1, 2, 2, 30, 400, rng.randrange(3000)]))
                )
                tables["otucount"].append((sample, otu, reads, f"{sample}_{otu}"))
        for table, assay, labels in (
            ("geneexpression", "G", GENES),
            ("histo", "H", SCORES),
        ):
            for sample in make_sample_ids(specimen, assay) * (site != "F"):
                for label in labels[:2] * (rng.random() < 0.9) + rng.sample(
                    labels, choice([1, 3])
                ):
                    batch = fuzz_text("B1", "B2", "B3")
                    animal_id = choice([animal] * 9 + ["A2"])
                    reading = (
                        fuzz_number(rng.randrange(-8, 20) / 4),
                        f"k{rng.randrange(400)}",
                    )
                    gene_row = (
                        sample,
                        batch,
                        animal_id,
                        fuzz_text(location),
                        label,
                        *reading,
                    )
                    histo_row = (
                        sample,
                        label,
                        animal_id,
                        fuzz_text(location),
                        batch,
                        *reading,
                    )
                    tables[table].append(gene_row if assay == "G" else histo_row)
    for control in ("BLANK_R1", "BLANK_R2", "NTC-M", "blank", "-M", "-R", ""):
        tables["otucount"] += [
            (control, otu, 5.0, None) for otu in OTUS[:2] + rng.sample(OTUS, 3)
        ]
    for otu in OTUS[3:]:
        lineage = (
            fuzz_text("sp"),
            fuzz_text(*"abcdefghijklmnop"),
            fuzz_text("f1", "f2"),
            "o",
            fuzz_text("c"),
            "p",
            "k",
        )
        tables["taxonomy"].append((otu, *lineage))

    return {
        name: _inject_duplicates_and_nulls(rng, name, rows)
        for name, rows in tables.items()
    }


def _inject_duplicates_and_nulls(
    rng: random.Random, name: str, rows: list[tuple]
) -> list[tuple]:
    """Duplicate some rows, inject nulls into all but the non-nullable column, and shuffle."""
    non_null_index = len(rows[0]) - 1 if name in ("histo", "geneexpression") else 0
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 6)
    dirty_rows = [
        tuple(
            None if i != non_null_index and rng.random() < 0.04 else v
            for i, v in enumerate(row)
        )
        for row in rows_with_duplicates
    ]
    rng.shuffle(dirty_rows)
    return dirty_rows
