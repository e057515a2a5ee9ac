SELECT *
FROM country_emission_rates
WHERE year = (SELECT max(year) FILTER (agrifood_kt_co2eq IS NOT NULL) FROM emissions_view)
