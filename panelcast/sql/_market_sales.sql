-- include: priced
SELECT m.market, p.year, p.month, p.quarter, p.province, p.city, p.atc4, p.nfc, p.molecule, p.product,
       p.pack_id, p.price, p.units, p.sales
FROM priced p JOIN (SELECT DISTINCT pack_id, market FROM market_packs) m ON m.pack_id = p.pack_id
