SELECT item_title, year_of_publication FROM catalogue WHERE contains(lower(item_title), 'the')
