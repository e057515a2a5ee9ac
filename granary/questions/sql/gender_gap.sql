SELECT area_code, region, year, fies_mod_sev_f_pct, fies_mod_sev_m_pct,
       fies_mod_sev_f_pct - fies_mod_sev_m_pct AS gap_pp
FROM world_and_continents
JOIN food_security_rows USING (area_code)
WHERE gap_pp IS NOT NULL
