"""Tests for the branch, catalog, menu and stop list loads against a pure-Python reference implementation."""

import re

from tests.support.plain_loading import stop_snapshots, upsert_rows
from tests.support.plain_reading import (
    entity,
    field,
    parse_flag,
    number,
    objects,
    read_dataset_polls,
    round_half_up,
    text,
)
from tests.support.results import assert_rows_equal, collect_rows, stored
from tillhouse.ingest import catalog, queries
from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.stop_lists import STOP_KEY, STOP_LIST_FEED, insert_new_stops
from tillhouse.sources.tables import BRANCHES, PRODUCTS, STOPS


def dishes(poll):
    products = objects(field(poll["body"], "products"))
    return [
        product
        for product in products
        if text(product.get("id")) and product.get("type") == "Dish"
    ]


def branch_number(*candidates):
    matches = (re.match(r"\s*([0-9]+)", text(candidate)) for candidate in candidates)
    return next((int(match[1]) for match in matches if match), None)


def test_load_organizations_matches_reference(spark, tables):
    records = [
        {
            "organization_id": organization_id,
            "organization_name": text(body.get("name")) or organization_id,
            "organization_code": text(body.get("code"))
            or text(branch_number(body.get("name"))),
            "is_active": not parse_flag(body.get("disabled")),
        }
        for body in (
            poll["body"] for poll in read_dataset_polls(tables, "organizations")
        )
        if (organization_id := entity(field(body, "id"), "org"))
    ]
    expected = upsert_rows(tables, BRANCHES, records)
    for row in expected:
        row["branch_number"] = branch_number(
            row["organization_name"], row["organization_code"]
        )
        row["is_selected"] = row["branch_number"] in range(10, 25)
    assert_rows_equal(queries.load_organizations(spark, tables), expected)


def test_load_catalog_products_matches_reference(spark, tables):
    products = {row["product_id"]: row for row in stored(tables, PRODUCTS)}
    for poll in read_dataset_polls(tables, "nomenclature"):
        categories = objects(field(poll["body"], "productCategories"))
        names = {
            text(entry.get("id")): text(entry.get("name"))
            for entry in categories
            if text(entry.get("id"))
        }
        for dish in dishes(poll):
            product_id = entity(dish["id"], "product")
            category = text(field(dish, "productCategoryId", "parentGroup"))
            products[product_id] = {
                "product_id": product_id,
                "product_name": text(dish.get("name")) or product_id,
                "category_id": entity(category, "category"),
                "category_name": text(dish.get("categoryName"))
                or names.get(category, ""),
                "cost_price": round_half_up(number(field(dish, "cost", "costPrice"))),
                "product_type": "Dish",
                "sku": text(field(dish, "sku", "article"))
                or products.get(product_id, {"sku": ""})["sku"],
                "is_active": not parse_flag(dish.get("isDeleted")),
                "is_deleted": parse_flag(dish.get("isDeleted")),
            }
    assert_rows_equal(queries.load_catalog_products(spark, tables), products.values())


def test_load_catalog_prices_matches_reference(spark, tables):
    prices = {}
    for poll in read_dataset_polls(tables, "nomenclature"):
        for dish in dishes(poll):
            entries = [("", "", field(dish, "price", "defaultSalePrice"))]
            entries += [
                ("", field(row, "size.name"), row.get("price"))
                for row in objects(dish.get("sizePrices"))
            ]
            entries += [
                (row.get("name"), "", row.get("price"))
                for row in objects(dish.get("priceCategories"))
            ]
            for category, size, price in entries:
                key = (
                    entity(dish["id"], "product"),
                    poll["org_filter"],
                    text(category) or "default",
                    text(size),
                )
                if number(price):
                    prices[key] = {
                        "price": round_half_up(number(price)),
                        "updated_at": poll["fetched_at"],
                    }
    expected = [
        dict(zip(catalog.PRICES.key, key), **price) for key, price in prices.items()
    ]
    assert_rows_equal(queries.load_catalog_prices(spark, tables), expected)


def probes(polls):
    source_poll = next((poll for poll in polls if dishes(poll)), None)
    return [
        {
            "poll_id": poll["poll_id"],
            "organization_id": poll["org_filter"],
            "probe_number": probe_number,
            "dishes": None if poll["is_broken"] else len(dishes(poll)),
            "is_source": poll is source_poll,
        }
        for probe_number, poll in enumerate(polls, 1)
    ]


def test_choose_catalog_source_matches_reference(spark, tables):
    assert_rows_equal(
        queries.choose_catalog_source(spark, tables),
        probes(read_dataset_polls(tables, "nomenclature")),
    )


def test_preferred_branch_filters_probes_only_if_it_has_polls(warehouse, awkward):
    polls = read_dataset_polls(awkward, "nomenclature")
    preferred_branch = next(
        poll["org_filter"] for poll in reversed(polls) if poll["org_filter"]
    )
    branch_polls = [poll for poll in polls if poll["org_filter"] == preferred_branch]
    assert_rows_equal(
        catalog.mark_source_catalog(read_polls(warehouse), preferred_branch),
        probes(branch_polls),
    )
    assert_rows_equal(
        catalog.mark_source_catalog(read_polls(warehouse), "never polled"),
        probes(polls),
    )


def test_load_external_menus_matches_reference(spark, tables):
    def parse_branch_ids(values):
        return {entity(value, "org") for value in values or []} - {None}

    availability, prices = {}, {}
    for poll in read_dataset_polls(tables, "external_menus"):
        if not poll["request_key"].startswith("external_menu:by_id:"):
            continue
        menu_id, raw_branch_ids = poll["request_key"].split(":", 3)[2:]
        requested_ids = parse_branch_ids(raw_branch_ids.split(","))
        categories = objects(field(poll["body"], "itemCategories"))
        for item in (
            item for category in categories for item in objects(category.get("items"))
        ):
            product_id = entity(field(item, "itemId", "id", "sku"), "product")
            sizes = objects(item.get("itemSizes")) or [{"prices": item.get("prices")}]
            for size in sizes if product_id else []:
                size_name, branch_ids = text(size.get("sizeName")), set(requested_ids)
                for row in objects(size.get("prices")) or [
                    {"price": item.get("price")}
                ]:
                    branch_ids |= parse_branch_ids(row.get("organizations"))
                    for branch in (
                        parse_branch_ids(row.get("organizations")) or requested_ids
                    ):
                        if number(row.get("price")):
                            prices[product_id, branch, size_name] = round_half_up(
                                number(row["price"])
                            )
                is_hidden = parse_flag(item.get("isHidden")) or parse_flag(
                    size.get("isHidden")
                )
                availability |= {
                    (product_id, branch, size_name, menu_id): not is_hidden
                    for branch in branch_ids
                }
    columns = ("product_id", "organization_id", "size_name", "menu_id")
    expected = [
        dict(zip(columns, key), is_available=flag, price=prices.get(key[:3]))
        for key, flag in availability.items()
    ]
    assert_rows_equal(queries.load_external_menus(spark, tables), expected)


def test_load_stop_lists_matches_reference(spark, tables):
    existing_rows = [{**row, "is_new": False} for row in stored(tables, STOPS)]
    open_keys = {
        tuple(row[column] for column in STOP_KEY)
        for row in existing_rows
        if row["ended_at"] is None
    }
    snapshot_keys = {
        (snapshot["organization_id"], *stop)
        for snapshot in stop_snapshots(tables)
        for stop in snapshot["stops"]
    }
    insert_defaults = {"ended_at": None, "avg_revenue_per_hour": 0, "is_new": True}
    inserted_rows = [
        dict(zip(STOP_KEY, key), **insert_defaults) for key in snapshot_keys - open_keys
    ]
    assert_rows_equal(
        queries.load_stop_lists(spark, tables), existing_rows + inserted_rows
    )


def test_stop_is_reinserted_with_new_id_only_after_it_ends(warehouse):
    def load_stops():
        insert_new_stops(warehouse, STOP_LIST_FEED.parse(read_polls(warehouse)))
        return [row["stoplist_id"] for row in collect_rows(warehouse.read(STOPS))]

    initial_ids = load_stops()
    assert sorted(load_stops()) == sorted(initial_ids)
    stops_df = warehouse.read(STOPS)
    warehouse.replace(STOPS, stops_df.withColumn("ended_at", stops_df.updated_at))
    ids_after_reopen = load_stops()
    assert len(initial_ids) < len(ids_after_reopen) == len(set(ids_after_reopen))
