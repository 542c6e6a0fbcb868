-- uses: described_records
SELECT r.*, r.section AS universo, c.country_iso
FROM described_records r JOIN countries c ON c.country = r.country
