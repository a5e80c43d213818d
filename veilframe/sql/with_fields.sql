-- The rows of `records` with a map of their policy fields and the reason for rejecting them.
SELECT *,
       ['gender', 'country', 'city', 'country_code', 'email', 'birthday', 'latitude', 'longitude',
        'firstname', 'lastname', 'phone', 'street', 'streetName', 'buildingNumber', 'zipcode',
        'image', 'website'] AS policy_keys,
       map(policy_keys, [coalesce(json_extract(record, '$.' || k),
                                  json_extract(record, '$.address.' || k)) FOR k IN policy_keys])
           AS field,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(record, '$.address') <> 'OBJECT'
                 AND NOT list_has_all(json_keys(record), policy_keys) THEN 'bad_address'
            WHEN list_has_any([json_type(field['latitude']), json_type(field['longitude'])],
                              ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_coordinate'
       END AS reason
FROM records
