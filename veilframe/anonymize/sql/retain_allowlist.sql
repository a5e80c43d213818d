SELECT gender, address.country, address.city, address.country_code FROM raw_persons
