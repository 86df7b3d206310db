SELECT nullif(nullif(trim(code, ' ' || chr(9)), ''), 'NA') AS code,
       nullif(nullif(trim(icao, ' ' || chr(9)), ''), 'NA') AS icao,
       nullif(nullif(trim(name, ' ' || chr(9)), ''), 'NA') AS name,
       latitude, longitude
FROM airports
