SELECT * EXCLUDE (unit_place, accepted) FROM document_facts WHERE accepted
