SELECT nullif(nullif(trim(airport_code, ' ' || chr(9)), ''), 'NA') AS code,
       nullif(nullif(trim(city_name, ' ' || chr(9)), ''), 'NA') AS city_name,
       nullif(nullif(trim(country, ' ' || chr(9)), ''), 'NA') AS country
FROM airport_dim
