SELECT
    objectid,
    ishighlight,
    nullif(accessionnumber, '') AS accessionnumber,
    nullif(accessionyear, '') AS accessionyear,
    ispublicdomain,
    nullif(primaryimage, '') AS primaryimage,
    nullif(primaryimagesmall, '') AS primaryimagesmall,
    nullif(additionalimages, '') AS additionalimages,
    nullif(constituents, '') AS constituents,
    nullif(department, '') AS department,
    nullif(objectname, '') AS objectname,
    nullif(title, '') AS title,
    nullif(culture, '') AS culture,
    nullif(period, '') AS period,
    nullif(dynasty, '') AS dynasty,
    nullif(reign, '') AS reign,
    nullif(portfolio, '') AS portfolio,
    nullif(artistrole, '') AS artistrole,
    nullif(artistprefix, '') AS artistprefix,
    nullif(artistdisplayname, '') AS artistdisplayname,
    nullif(artistdisplaybio, '') AS artistdisplaybio,
    nullif(artistsuffix, '') AS artistsuffix,
    nullif(artistalphasort, '') AS artistalphasort,
    nullif(artistnationality, '') AS artistnationality,
    nullif(artistbegindate, '') AS artistbegindate,
    nullif(artistenddate, '') AS artistenddate,
    nullif(artistgender, '') AS artistgender,
    nullif(artistwikidata_url, '') AS artistwikidata_url,
    nullif(artistulan_url, '') AS artistulan_url,
    nullif(objectdate, '') AS objectdate,
    objectbegindate,
    objectenddate,
    nullif(medium, '') AS medium,
    nullif(dimensions, '') AS dimensions,
    nullif(measurements, '') AS measurements,
    nullif(creditline, '') AS creditline,
    nullif(geographytype, '') AS geographytype,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(county, '') AS county,
    nullif(country, '') AS country,
    nullif(region, '') AS region,
    nullif(subregion, '') AS subregion,
    nullif(locale, '') AS locale,
    nullif(locus, '') AS locus,
    nullif(excavation, '') AS excavation,
    nullif(river, '') AS river,
    nullif(classification, '') AS classification,
    nullif(rightsandreproduction, '') AS rightsandreproduction,
    nullif(linkresource, '') AS linkresource,
    nullif(metadatadate, '') AS metadatadate,
    nullif(repository, '') AS repository,
    nullif(objecturl, '') AS objecturl,
    nullif(tags, '') AS tags,
    nullif(objectwikidata_url, '') AS objectwikidata_url,
    istimelinework,
    nullif(gallerynumber, '') AS gallerynumber
FROM raw_objects
