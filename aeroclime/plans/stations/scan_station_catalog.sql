SELECT * FROM station_catalog
