SELECT unnest(json_transform(element, {{run_structure}})) FROM ({{staged_elements}})
