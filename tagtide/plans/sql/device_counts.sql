-- Valid posts counted per device label.
WITH parsed AS (
  SELECT seq, value, CASE WHEN json_valid(value) THEN value END AS j FROM feed_lines
), objects AS (
  SELECT seq, value, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
  FROM parsed
), verdicts AS (
  SELECT seq, value, o, is_object,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN (json_type(o, '$.createdAt') IS NULL OR json_type(o, '$.createdAt') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.createdAt') = 'VARCHAR' THEN 'wrong_type'
         WHEN (json_type(o, '$.id') IS NULL OR json_type(o, '$.id') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.id') = 'BIGINT' OR (json_type(o, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.text') IS NULL OR json_type(o, '$.text') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.text') = 'VARCHAR' THEN 'wrong_type'
         WHEN (json_type(o, '$.source') IS NULL OR json_type(o, '$.source') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.source') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.device') IS NULL OR json_type(o, '$.device') = 'NULL') AND NOT json_type(o, '$.device') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.lang') IS NULL OR json_type(o, '$.lang') = 'NULL') AND NOT json_type(o, '$.lang') = 'VARCHAR' THEN 'wrong_type'
         WHEN (json_type(o, '$.user') IS NULL OR json_type(o, '$.user') = 'NULL') THEN 'missing_field' WHEN json_type(o, '$.user') <> 'OBJECT' THEN 'wrong_type'
         WHEN (json_type(o, '$.user.id') IS NULL OR json_type(o, '$.user.id') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.id') = 'BIGINT' OR (json_type(o, '$.user.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.id') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.name') IS NULL OR json_type(o, '$.user.name') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.user.name') = 'VARCHAR' THEN 'wrong_type'
         WHEN (json_type(o, '$.user.screenName') IS NULL OR json_type(o, '$.user.screenName') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.user.screenName') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.user.location') IS NULL OR json_type(o, '$.user.location') = 'NULL') AND NOT json_type(o, '$.user.location') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.user.url') IS NULL OR json_type(o, '$.user.url') = 'NULL') AND NOT json_type(o, '$.user.url') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.user.description') IS NULL OR json_type(o, '$.user.description') = 'NULL') AND NOT json_type(o, '$.user.description') = 'VARCHAR' THEN 'wrong_type'
         WHEN (json_type(o, '$.user.followersCount') IS NULL OR json_type(o, '$.user.followersCount') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.followersCount') = 'BIGINT' OR (json_type(o, '$.user.followersCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.followersCount') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.friendsCount') IS NULL OR json_type(o, '$.user.friendsCount') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.friendsCount') = 'BIGINT' OR (json_type(o, '$.user.friendsCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.friendsCount') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.listedCount') IS NULL OR json_type(o, '$.user.listedCount') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.listedCount') = 'BIGINT' OR (json_type(o, '$.user.listedCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.listedCount') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.favouritesCount') IS NULL OR json_type(o, '$.user.favouritesCount') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.favouritesCount') = 'BIGINT' OR (json_type(o, '$.user.favouritesCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.favouritesCount') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.statusesCount') IS NULL OR json_type(o, '$.user.statusesCount') = 'NULL') THEN 'missing_field' WHEN NOT (json_type(o, '$.user.statusesCount') = 'BIGINT' OR (json_type(o, '$.user.statusesCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.statusesCount') AS BIGINT) IS NOT NULL)) THEN 'wrong_type'
         WHEN (json_type(o, '$.user.createdAt') IS NULL OR json_type(o, '$.user.createdAt') = 'NULL') THEN 'missing_field' WHEN NOT json_type(o, '$.user.createdAt') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.user.lang') IS NULL OR json_type(o, '$.user.lang') = 'NULL') AND NOT json_type(o, '$.user.lang') = 'VARCHAR' THEN 'wrong_type'
         WHEN NOT (json_type(o, '$.user.profileImageUrl') IS NULL OR json_type(o, '$.user.profileImageUrl') = 'NULL') AND NOT json_type(o, '$.user.profileImageUrl') = 'VARCHAR' THEN 'wrong_type'
    END AS reason,
    CASE WHEN NOT is_object THEN NULL
         WHEN (json_type(o, '$.createdAt') IS NULL OR json_type(o, '$.createdAt') = 'NULL') THEN 'createdAt' WHEN NOT json_type(o, '$.createdAt') = 'VARCHAR' THEN 'createdAt'
         WHEN (json_type(o, '$.id') IS NULL OR json_type(o, '$.id') = 'NULL') THEN 'id' WHEN NOT (json_type(o, '$.id') = 'BIGINT' OR (json_type(o, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) IS NOT NULL)) THEN 'id'
         WHEN (json_type(o, '$.text') IS NULL OR json_type(o, '$.text') = 'NULL') THEN 'text' WHEN NOT json_type(o, '$.text') = 'VARCHAR' THEN 'text'
         WHEN (json_type(o, '$.source') IS NULL OR json_type(o, '$.source') = 'NULL') THEN 'source' WHEN NOT json_type(o, '$.source') = 'VARCHAR' THEN 'source'
         WHEN NOT (json_type(o, '$.device') IS NULL OR json_type(o, '$.device') = 'NULL') AND NOT json_type(o, '$.device') = 'VARCHAR' THEN 'device'
         WHEN NOT (json_type(o, '$.lang') IS NULL OR json_type(o, '$.lang') = 'NULL') AND NOT json_type(o, '$.lang') = 'VARCHAR' THEN 'lang'
         WHEN (json_type(o, '$.user') IS NULL OR json_type(o, '$.user') = 'NULL') THEN 'user' WHEN json_type(o, '$.user') <> 'OBJECT' THEN 'user'
         WHEN (json_type(o, '$.user.id') IS NULL OR json_type(o, '$.user.id') = 'NULL') THEN 'user.id' WHEN NOT (json_type(o, '$.user.id') = 'BIGINT' OR (json_type(o, '$.user.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.id') AS BIGINT) IS NOT NULL)) THEN 'user.id'
         WHEN (json_type(o, '$.user.name') IS NULL OR json_type(o, '$.user.name') = 'NULL') THEN 'user.name' WHEN NOT json_type(o, '$.user.name') = 'VARCHAR' THEN 'user.name'
         WHEN (json_type(o, '$.user.screenName') IS NULL OR json_type(o, '$.user.screenName') = 'NULL') THEN 'user.screenName' WHEN NOT json_type(o, '$.user.screenName') = 'VARCHAR' THEN 'user.screenName'
         WHEN NOT (json_type(o, '$.user.location') IS NULL OR json_type(o, '$.user.location') = 'NULL') AND NOT json_type(o, '$.user.location') = 'VARCHAR' THEN 'user.location'
         WHEN NOT (json_type(o, '$.user.url') IS NULL OR json_type(o, '$.user.url') = 'NULL') AND NOT json_type(o, '$.user.url') = 'VARCHAR' THEN 'user.url'
         WHEN NOT (json_type(o, '$.user.description') IS NULL OR json_type(o, '$.user.description') = 'NULL') AND NOT json_type(o, '$.user.description') = 'VARCHAR' THEN 'user.description'
         WHEN (json_type(o, '$.user.followersCount') IS NULL OR json_type(o, '$.user.followersCount') = 'NULL') THEN 'user.followersCount' WHEN NOT (json_type(o, '$.user.followersCount') = 'BIGINT' OR (json_type(o, '$.user.followersCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.followersCount') AS BIGINT) IS NOT NULL)) THEN 'user.followersCount'
         WHEN (json_type(o, '$.user.friendsCount') IS NULL OR json_type(o, '$.user.friendsCount') = 'NULL') THEN 'user.friendsCount' WHEN NOT (json_type(o, '$.user.friendsCount') = 'BIGINT' OR (json_type(o, '$.user.friendsCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.friendsCount') AS BIGINT) IS NOT NULL)) THEN 'user.friendsCount'
         WHEN (json_type(o, '$.user.listedCount') IS NULL OR json_type(o, '$.user.listedCount') = 'NULL') THEN 'user.listedCount' WHEN NOT (json_type(o, '$.user.listedCount') = 'BIGINT' OR (json_type(o, '$.user.listedCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.listedCount') AS BIGINT) IS NOT NULL)) THEN 'user.listedCount'
         WHEN (json_type(o, '$.user.favouritesCount') IS NULL OR json_type(o, '$.user.favouritesCount') = 'NULL') THEN 'user.favouritesCount' WHEN NOT (json_type(o, '$.user.favouritesCount') = 'BIGINT' OR (json_type(o, '$.user.favouritesCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.favouritesCount') AS BIGINT) IS NOT NULL)) THEN 'user.favouritesCount'
         WHEN (json_type(o, '$.user.statusesCount') IS NULL OR json_type(o, '$.user.statusesCount') = 'NULL') THEN 'user.statusesCount' WHEN NOT (json_type(o, '$.user.statusesCount') = 'BIGINT' OR (json_type(o, '$.user.statusesCount') = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.user.statusesCount') AS BIGINT) IS NOT NULL)) THEN 'user.statusesCount'
         WHEN (json_type(o, '$.user.createdAt') IS NULL OR json_type(o, '$.user.createdAt') = 'NULL') THEN 'user.createdAt' WHEN NOT json_type(o, '$.user.createdAt') = 'VARCHAR' THEN 'user.createdAt'
         WHEN NOT (json_type(o, '$.user.lang') IS NULL OR json_type(o, '$.user.lang') = 'NULL') AND NOT json_type(o, '$.user.lang') = 'VARCHAR' THEN 'user.lang'
         WHEN NOT (json_type(o, '$.user.profileImageUrl') IS NULL OR json_type(o, '$.user.profileImageUrl') = 'NULL') AND NOT json_type(o, '$.user.profileImageUrl') = 'VARCHAR' THEN 'user.profileImageUrl'
    END AS field
  FROM objects
)
SELECT CASE WHEN contains(lower(json_extract_string(o, '$.source')), 'android') THEN 'android'
              WHEN contains(lower(json_extract_string(o, '$.source')), 'iphone') THEN 'iphone'
              WHEN contains(lower(json_extract_string(o, '$.source')), 'web') THEN 'web' ELSE '' END AS device, COUNT(*) AS n
FROM verdicts WHERE reason IS NULL GROUP BY ALL
