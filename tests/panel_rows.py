"""Schemas and rows that several tests build their tables from."""

PANEL_SCHEMA = ("year string, month string, quarter string, province string, city string, "
                "district string, facility_id string, atc4 string, nfc string, molecule string, "
                "product string, pack_id string, units double, sales double, is_imputed int")
FRAME_SCHEMA = ("facility_id string, province string, city string, district string, size double, "
                "is_sampled boolean, segment int")


def panel_row(month, facility, sales, units=1.0, pack="P000001", province="PV", city="C1",
              district="D1", molecule="M"):
    q = f"{month[:4]}Q{(int(month[4:]) + 2) // 3}"
    return (month[:4], month, q, province, city, district, facility, "A", "N", molecule, "PR", pack,
            units, sales, 0)
